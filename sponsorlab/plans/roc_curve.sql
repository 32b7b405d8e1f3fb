WITH t AS (SELECT DISTINCT * FROM impressions WHERE split = 'test'),
tot AS (SELECT sum(click) AS p, sum(1 - click) AS n FROM t),
th AS (SELECT DISTINCT y_prob AS threshold FROM t)
SELECT th.threshold,
       CASE WHEN tot.n > 0 THEN (SELECT count(*) FROM t WHERE t.y_prob >= th.threshold AND t.click = 0) / tot.n END AS fpr,
       CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM t WHERE t.y_prob >= th.threshold AND t.click = 1) / tot.p END AS tpr
FROM th CROSS JOIN tot
