WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
x AS (SELECT CAST(stars AS DOUBLE) AS stars, CAST(review_count AS DOUBLE) AS review_count, latitude, longitude,
             CAST(is_open AS DOUBLE) AS is_open,
             CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trunc(CAST(s AS DOUBLE)) END AS price_range
      FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(attributes['RestaurantsPriceRange2'], '^\s+|\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^"+|"+$', '', 'g') AS s FROM r)),
l AS (SELECT row_number() OVER () AS rid, * FROM x),
u AS (UNPIVOT l ON stars, review_count, latitude, longitude, is_open, price_range INTO NAME col VALUE v),
p AS (SELECT a.col AS col_a, b.col AS col_b, count(*) AS n, corr(a.v, b.v) AS c, var_pop(a.v) AS va, var_pop(b.v) AS vb
      FROM u a JOIN u b ON a.rid = b.rid GROUP BY 1, 2),
names AS (SELECT unnest(['stars', 'review_count', 'latitude', 'longitude', 'is_open', 'price_range']) AS col)
SELECT na.col AS col_a, nb.col AS col_b, CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN p.c END AS corr
FROM names na CROSS JOIN names nb LEFT JOIN p ON p.col_a = na.col AND p.col_b = nb.col
