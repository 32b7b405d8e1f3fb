WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test'),
n AS (SELECT count(*) AS n FROM t),
r AS (SELECT t.*, row_number() OVER (ORDER BY ad_position, impression_id) AS rk FROM t),
q AS (SELECT r.*, CAST(CASE WHEN n.n <= 1 THEN 1 ELSE greatest(1, ceil((rk - 1) * 4.0 / (n.n - 1))) END AS INTEGER) AS quartile
      FROM r CROSS JOIN n),
ar AS (SELECT quartile, click,
              (rank() OVER (PARTITION BY quartile ORDER BY y_prob)
               + (count(*) OVER (PARTITION BY quartile, y_prob) - 1) / 2.0) AS avg_rank
       FROM q),
a AS (SELECT quartile, sum(click) AS p, sum(1 - click) AS ng,
             sum(CASE WHEN click = 1 THEN avg_rank ELSE 0 END) AS rs FROM ar GROUP BY quartile)
SELECT q.quartile, CAST(count(*) AS BIGINT) AS rows, min(q.ad_position) AS min_position, max(q.ad_position) AS max_position,
       any_value(CASE WHEN a.p > 0 AND a.ng > 0 THEN (a.rs - a.p * (a.p + 1) / 2.0) / (a.p * a.ng) END) AS auc
FROM q JOIN a ON q.quartile = a.quartile GROUP BY q.quartile
