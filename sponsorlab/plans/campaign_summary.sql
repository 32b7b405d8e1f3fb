WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT *, bid * predicted_ctr AS score FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
r AS (SELECT *,
             row_number() OVER w AS position,
             lead(score) OVER w AS next_score
      FROM e WINDOW w AS (PARTITION BY request_id ORDER BY score DESC, bid ASC, cand_seq ASC)),
wins AS (SELECT campaign_id, predicted_ctr,
                least(bid, coalesce(CASE WHEN position < 3 THEN next_score END / predicted_ctr + 0.01, 0.10)) AS price
         FROM r WHERE position <= 3),
agg AS (SELECT campaign_id, sum(price) AS spend, CAST(count(*) AS BIGINT) AS impressions,
               sum(predicted_ctr) AS expected_clicks
        FROM wins GROUP BY campaign_id),
s AS (SELECT agg.*, agg.expected_clicks * coalesce(k.value_per_click, 5.0) AS revenue
      FROM agg LEFT JOIN (SELECT DISTINCT campaign_id, value_per_click FROM campaigns) k
      ON agg.campaign_id = k.campaign_id)
SELECT campaign_id, spend, impressions, expected_clicks, revenue, revenue AS social_welfare,
       spend / greatest(expected_clicks, 1.0) AS avg_cpc,
       (revenue - spend) / greatest(spend, 1e-9) AS advertiser_roi
FROM s
