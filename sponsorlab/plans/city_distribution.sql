WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
raw AS (SELECT city, count(*) AS n FROM r GROUP BY city),
nrm AS (SELECT coalesce(CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL
                            WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                            WHEN 'Phx' THEN 'Phoenix' ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END, 'Unknown') AS city,
               count(*) AS n FROM r GROUP BY 1),
al AS (SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, count(*) AS n FROM r
       WHERE regexp_replace(city, '^\s+|\s+$', '', 'g') IN ('St. Louis', 'St. Petersburg', 'Phx') GROUP BY 1)
SELECT 'raw' AS stage, CAST(rk AS INTEGER) AS rank, city, CAST(n AS BIGINT) AS businesses
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, city ASC NULLS FIRST) AS rk FROM raw) WHERE rk <= 20
UNION ALL
SELECT 'normalized', CAST(rk AS INTEGER), city, CAST(n AS BIGINT)
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, city ASC NULLS FIRST) AS rk FROM nrm) WHERE rk <= 20
UNION ALL
SELECT 'alias', CAST(NULL AS INTEGER), city, CAST(n AS BIGINT) FROM al
