WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test' AND user_id IS NOT NULL),
g AS (SELECT user_id, count(*) AS rows FROM t GROUP BY user_id HAVING count(*) >= 2),
r AS (SELECT t.*, row_number() OVER (PARTITION BY t.user_id ORDER BY y_prob DESC, impression_id) AS rk,
             row_number() OVER (PARTITION BY t.user_id ORDER BY click DESC, impression_id) AS ik
      FROM t JOIN g ON t.user_id = g.user_id),
d AS (SELECT user_id,
             sum(CASE WHEN rk <= 10 THEN click / log2(rk + 1) ELSE 0 END) AS dcg,
             sum(CASE WHEN ik <= 10 THEN click / log2(ik + 1) ELSE 0 END) AS idcg
      FROM r GROUP BY user_id),
per AS (SELECT g.user_id, CAST(g.rows AS BIGINT) AS rows, CASE WHEN d.idcg > 0 THEN d.dcg / d.idcg ELSE 0.0 END AS ndcg
        FROM g JOIN d ON g.user_id = d.user_id)
SELECT * FROM per
UNION ALL
SELECT '__mean__', CAST(NULL AS BIGINT), coalesce(avg(ndcg), 0.0) FROM per
