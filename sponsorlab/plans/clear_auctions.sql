WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT *, bid * predicted_ctr AS score FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
r AS (SELECT *,
             row_number() OVER w AS position,
             lead(score) OVER w AS next_score
      FROM e WINDOW w AS (PARTITION BY request_id ORDER BY score DESC, bid ASC, cand_seq ASC))
SELECT request_id, cand_seq, campaign_id, business_id, CAST(position AS INTEGER) AS position, bid, predicted_ctr,
       least(bid, coalesce(CASE WHEN position < 3 THEN next_score END / predicted_ctr + 0.01, 0.10)) AS price
FROM r
WHERE position <= 3
