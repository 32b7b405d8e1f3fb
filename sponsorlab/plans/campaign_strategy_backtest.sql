WITH i AS (SELECT DISTINCT * FROM impressions),
u AS (SELECT campaign_id, greatest(arg_max(budget, (updated_at, update_id)), 0) AS budget
      FROM budget_updates WHERE budget IS NOT NULL GROUP BY campaign_id),
m AS (SELECT campaign_id, median(bid_amount) AS med FROM i GROUP BY campaign_id),
r AS (SELECT i.*, m.med, u.budget, coalesce(c.value_per_click, 5.0) AS v
      FROM i JOIN m USING (campaign_id) LEFT JOIN (SELECT DISTINCT * FROM campaigns) c USING (campaign_id)
      LEFT JOIN u USING (campaign_id)),
l AS (SELECT *, 'truthful' AS strategy, y_prob * v AS bid FROM r UNION ALL SELECT *, 'shaded', 0.7 * (y_prob * v) FROM r
      UNION ALL SELECT *, 'aggressive', 1.3 * (y_prob * v) FROM r UNION ALL SELECT *, 'median', med FROM r),
s AS (SELECT *, bid >= bid_amount AS won,
             sum(CASE WHEN bid >= bid_amount THEN bid_amount ELSE 0 END)
                 OVER (PARTITION BY campaign_id, strategy ORDER BY ts, impression_id) AS spent FROM l),
a AS (SELECT campaign_id, strategy, budget, v, count(*) FILTER (WHERE ok) AS n,
             coalesce(sum(click) FILTER (WHERE ok), 0) AS k, coalesce(sum(bid_amount) FILTER (WHERE ok), 0.0) AS cost
      FROM (SELECT *, won AND (budget IS NULL OR spent <= budget) AS ok FROM s) GROUP BY ALL)
SELECT campaign_id, strategy, budget, CAST(n AS BIGINT) AS impressions, CAST(k AS BIGINT) AS clicks, cost,
       k * v AS revenue, k * v - cost AS profit, cost / greatest(k, 1) AS cpc, (k * v - cost) / greatest(cost, 1e-9) AS roi
FROM a
