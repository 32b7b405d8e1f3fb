WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
x AS (SELECT 'stars' AS column_name, 25 AS bins, CAST(stars AS DOUBLE) AS x FROM r WHERE stars IS NOT NULL
      UNION ALL SELECT 'review_count', 80, CAST(review_count AS DOUBLE) FROM r WHERE review_count IS NOT NULL
      UNION ALL SELECT 'log_review_count', 80, ln(1 + greatest(CAST(review_count AS DOUBLE), 0.0)) FROM r WHERE review_count IS NOT NULL),
m AS (SELECT column_name, any_value(bins) AS bins, min(x) AS lo, max(x) AS hi FROM x GROUP BY 1),
bx AS (SELECT x.column_name, CASE WHEN m.hi = m.lo THEN 0 ELSE CAST(least(floor((x.x - m.lo) / ((m.hi - m.lo) / m.bins)), m.bins - 1) AS INTEGER) END AS bin FROM x JOIN m USING (column_name)),
cnt AS (SELECT column_name, bin, count(*) AS n FROM bx GROUP BY 1, 2),
g AS (SELECT m.*, CAST(i AS INTEGER) AS bin FROM m CROSS JOIN range(0, 80) r(i) WHERE i < m.bins)
SELECT g.column_name, g.bin, g.lo + g.bin * ((g.hi - g.lo) / g.bins) AS lower, g.lo + (g.bin + 1) * ((g.hi - g.lo) / g.bins) AS upper,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN cnt ON g.column_name = cnt.column_name AND g.bin = cnt.bin
