WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test'),
ar AS (SELECT *, rank() OVER (ORDER BY y_prob) + (count(*) OVER (PARTITION BY y_prob) - 1) / 2.0 AS avg_rank FROM t),
g_auc AS (SELECT CASE WHEN sum(click) > 0 AND sum(1 - click) > 0
                      THEN (sum(CASE WHEN click = 1 THEN avg_rank ELSE 0 END) - sum(click) * (sum(click) + 1) / 2.0)
                           / (sum(click) * sum(1 - click)) END AS v FROM ar),
g_ll AS (SELECT avg(-(click * ln(least(greatest(y_prob, 1e-7), 1 - 1e-7))
                      + (1 - click) * ln(1 - least(greatest(y_prob, 1e-7), 1 - 1e-7)))) AS v FROM t),
bn AS (SELECT *, len(list_filter(range(1, 10), lambda i: CAST(i AS DOUBLE) * (CAST(1 AS DOUBLE) / 10) <= y_prob)) AS bin FROM t),
g_ece AS (SELECT sum(c * abs(ml - ms)) / sum(c) AS v
          FROM (SELECT bin, count(*) AS c, avg(y_prob) AS ms, avg(CAST(click AS DOUBLE)) AS ml FROM bn GROUP BY bin)),
rk AS (SELECT click, row_number() OVER (ORDER BY y_prob DESC, impression_id) AS r,
              row_number() OVER (ORDER BY click DESC, impression_id) AS ir FROM t),
g_ndcg AS (SELECT CASE WHEN sum(CASE WHEN ir <= 10 THEN click / log2(ir + 1) ELSE 0 END) > 0
                       THEN sum(CASE WHEN r <= 10 THEN click / log2(r + 1) ELSE 0 END)
                            / sum(CASE WHEN ir <= 10 THEN click / log2(ir + 1) ELSE 0 END) ELSE 0.0 END AS v FROM rk),
top AS (SELECT campaign_cuisine, count(*) AS n FROM t WHERE campaign_cuisine IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, campaign_cuisine LIMIT 20),
st AS (SELECT t.* FROM t JOIN top ON t.campaign_cuisine = top.campaign_cuisine),
sar AS (SELECT *, rank() OVER (PARTITION BY campaign_cuisine ORDER BY y_prob)
                  + (count(*) OVER (PARTITION BY campaign_cuisine, y_prob) - 1) / 2.0 AS avg_rank FROM st),
s_auc AS (SELECT campaign_cuisine, count(*) AS n,
                 CASE WHEN sum(click) > 0 AND sum(1 - click) > 0
                      THEN (sum(CASE WHEN click = 1 THEN avg_rank ELSE 0 END) - sum(click) * (sum(click) + 1) / 2.0)
                           / (sum(click) * sum(1 - click)) END AS v FROM sar GROUP BY 1),
sbn AS (SELECT *, len(list_filter(range(1, 10), lambda i: CAST(i AS DOUBLE) * (CAST(1 AS DOUBLE) / 10) <= y_prob)) AS bin FROM st),
s_ece AS (SELECT campaign_cuisine, sum(c) AS n, sum(c * abs(ml - ms)) / sum(c) AS v
          FROM (SELECT campaign_cuisine, bin, count(*) AS c, avg(y_prob) AS ms, avg(CAST(click AS DOUBLE)) AS ml
                FROM sbn GROUP BY 1, 2) GROUP BY 1)
SELECT 'auc' AS metric, CAST(NULL AS VARCHAR) AS segment_col, CAST(NULL AS VARCHAR) AS segment, v AS value FROM g_auc
UNION ALL SELECT 'log_loss', NULL, NULL, v FROM g_ll
UNION ALL SELECT 'ece', NULL, NULL, v FROM g_ece
UNION ALL SELECT 'ndcg_at_10', NULL, NULL, v FROM g_ndcg
UNION ALL SELECT 'segment_auc', 'campaign_cuisine', campaign_cuisine, v FROM s_auc WHERE n >= 10
UNION ALL SELECT 'segment_ece', 'campaign_cuisine', campaign_cuisine, v FROM s_ece WHERE n >= 50
