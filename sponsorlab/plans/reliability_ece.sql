WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test'),
b AS (SELECT *, CAST(len(list_filter(range(1, 10), lambda i: CAST(i AS DOUBLE) * (CAST(1 AS DOUBLE) / 10) <= y_prob)) AS INTEGER) AS bin FROM t),
s AS (SELECT bin, count(*) AS c, avg(y_prob) AS ms, avg(CAST(click AS DOUBLE)) AS ml FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 10) r(i)),
n AS (SELECT count(*) AS n FROM t),
e AS (SELECT sum(s.c / n.n * abs(s.ml - s.ms)) AS ece FROM s CROSS JOIN n)
SELECT g.bin, CAST(coalesce(s.c, 0) AS BIGINT) AS count, s.ms AS mean_score, s.ml AS mean_label, e.ece
FROM g LEFT JOIN s ON g.bin = s.bin CROSS JOIN e
