WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
t AS (SELECT DISTINCT business_id, unnest(toks) AS category FROM r),
c AS (SELECT category, count(DISTINCT business_id) AS n FROM t GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, category, CAST(n AS BIGINT) AS businesses
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, category) AS rk FROM c) WHERE rk <= 30
