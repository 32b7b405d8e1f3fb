WITH t AS (
  SELECT business_id,
         coalesce(list_filter(list_transform(string_split(categories, ','),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                              lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS tokens
  FROM businesses)
SELECT business_id, tokens,
       coalesce((SELECT x FROM (SELECT unnest(tokens) AS x, generate_subscripts(tokens, 1) AS i)
                 ORDER BY length(x) DESC, lower(x) DESC, i LIMIT 1), 'Other') AS primary_cuisine
FROM t
