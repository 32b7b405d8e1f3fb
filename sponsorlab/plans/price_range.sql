WITH t AS (
  SELECT business_id,
         regexp_replace(regexp_replace(regexp_replace(attributes['RestaurantsPriceRange2'], '^\s+|\s+$', '', 'g'),
                                       '^''+|''+$', '', 'g'), '^"+|"+$', '', 'g') AS s
  FROM businesses),
p AS (SELECT business_id,
             CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN trunc(CAST(s AS DOUBLE)) END AS price_range
      FROM t)
SELECT business_id, price_range, CAST(CASE WHEN price_range IS NULL THEN 1 ELSE 0 END AS INTEGER) AS price_missing FROM p
