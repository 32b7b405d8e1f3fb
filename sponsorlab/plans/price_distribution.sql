WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
p AS (SELECT CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trunc(CAST(s AS DOUBLE)) END AS p
      FROM (SELECT regexp_replace(regexp_replace(regexp_replace(attributes['RestaurantsPriceRange2'], '^\s+|\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^"+|"+$', '', 'g') AS s FROM r)),
tot AS (SELECT count(*) AS n FROM p)
SELECT CASE WHEN p IS NULL THEN 'missing' ELSE CAST(CAST(p AS BIGINT) AS VARCHAR) END AS price_level,
       CAST(count(*) AS BIGINT) AS businesses, 100.0 * count(*) / any_value(tot.n) AS pct
FROM p CROSS JOIN tot GROUP BY 1
