WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT * FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr))
SELECT request_id, cand_seq, campaign_id, bid, predicted_ctr, bid * predicted_ctr AS score,
       CAST(row_number() OVER (PARTITION BY request_id
                               ORDER BY bid * predicted_ctr DESC, bid ASC, cand_seq ASC) AS INTEGER) AS position
FROM e
