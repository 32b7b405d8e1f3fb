WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test'),
q AS (SELECT quantile_cont(y_prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges FROM t),
b AS (SELECT t.*, CAST(len(list_filter(q.inner_edges, lambda e: e < t.y_prob)) AS INTEGER) AS bin FROM t CROSS JOIN q)
SELECT bin, CAST(count(*) AS BIGINT) AS rows, avg(y_prob) AS mean_score, avg(CAST(click AS DOUBLE)) AS click_rate
FROM b GROUP BY bin
