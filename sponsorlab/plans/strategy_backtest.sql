WITH i AS (SELECT DISTINCT * FROM impressions),
m AS (SELECT median(bid_amount) AS med FROM i),
l AS (SELECT 'truthful' AS strategy, y_prob * 5.0 AS bid, bid_amount, click FROM i
      UNION ALL SELECT 'shaded', 0.7 * (y_prob * 5.0), bid_amount, click FROM i
      UNION ALL SELECT 'aggressive', 1.3 * (y_prob * 5.0), bid_amount, click FROM i
      UNION ALL SELECT 'median', m.med, bid_amount, click FROM i CROSS JOIN m),
a AS (SELECT strategy, count(*) FILTER (WHERE bid >= bid_amount) AS n,
             coalesce(sum(click) FILTER (WHERE bid >= bid_amount), 0) AS k,
             coalesce(sum(bid_amount) FILTER (WHERE bid >= bid_amount), 0.0) AS cost FROM l GROUP BY strategy)
SELECT strategy, CAST(n AS BIGINT) AS impressions, CAST(k AS BIGINT) AS clicks, cost, k * 5.0 AS revenue,
       k * 5.0 - cost AS profit, cost / greatest(k, 1) AS cpc, (k * 5.0 - cost) / greatest(cost, 1e-9) AS roi
FROM a
