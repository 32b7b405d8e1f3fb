WITH i AS (SELECT DISTINCT * FROM impressions),
x AS (SELECT *, ln(least(greatest(y_prob, 1e-6), 1 - 1e-6) / (1 - least(greatest(y_prob, 1e-6), 1 - 1e-6))) AS lx FROM i),
f AS (SELECT regr_slope(CAST(click AS DOUBLE), lx) AS slope, regr_intercept(CAST(click AS DOUBLE), lx) AS intercept
      FROM x WHERE split = 'val'),
t AS (SELECT x.*, 1 / (1 + exp(-(f.slope * x.lx + f.intercept))) AS cal FROM x CROSS JOIN f WHERE split = 'test'),
b AS (SELECT *, len(list_filter(range(1, 10), lambda i: CAST(i AS DOUBLE) * (CAST(1 AS DOUBLE) / 10) <= y_prob)) AS b_raw,
                len(list_filter(range(1, 10), lambda i: CAST(i AS DOUBLE) * (CAST(1 AS DOUBLE) / 10) <= cal)) AS b_cal FROM t),
n AS (SELECT count(*) AS n FROM t),
er AS (SELECT sum(c / n * abs(ml - ms)) AS e FROM (SELECT b_raw, count(*) AS c, avg(y_prob) AS ms, avg(CAST(click AS DOUBLE)) AS ml FROM b GROUP BY 1) CROSS JOIN n),
ec AS (SELECT sum(c / n * abs(ml - ms)) AS e FROM (SELECT b_cal, count(*) AS c, avg(cal) AS ms, avg(CAST(click AS DOUBLE)) AS ml FROM b GROUP BY 1) CROSS JOIN n)
SELECT f.slope, f.intercept, er.e AS ece_raw, ec.e AS ece_calibrated FROM f CROSS JOIN er CROSS JOIN ec
