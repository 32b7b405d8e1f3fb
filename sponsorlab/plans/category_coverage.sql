WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
t AS (SELECT DISTINCT business_id, unnest(toks) AS category FROM r),
c AS (SELECT category, row_number() OVER (ORDER BY count(DISTINCT business_id) DESC, category) AS rk FROM t GROUP BY 1),
best AS (SELECT t.business_id, min(c.rk) AS best FROM t JOIN c ON t.category = c.category GROUP BY 1),
tot AS (SELECT count(*) AS n FROM r),
k AS (SELECT c.rk AS k, (SELECT count(*) FROM best WHERE best.best <= c.rk) / tot.n AS cov FROM c CROSS JOIN tot),
h AS (SELECT min(k) AS kh FROM k WHERE cov >= 0.8),
l AS (SELECT max(k) AS kl FROM k)
SELECT CAST(coalesce(h.kh, l.kl, 0) AS BIGINT) AS categories_needed, CAST(coalesce(l.kl, 0) AS BIGINT) AS total_categories,
       coalesce((SELECT cov FROM k WHERE k.k = coalesce(h.kh, l.kl)), 0.0) AS coverage, h.kh IS NOT NULL AS reached
FROM h CROSS JOIN l
