WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
           FROM businesses)
SELECT business_id, name, address,
       CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL WHEN 'St. Louis' THEN 'Saint Louis'
            WHEN 'St. Petersburg' THEN 'Saint Petersburg' WHEN 'Phx' THEN 'Phoenix'
            ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END AS city,
       state, postal_code, latitude, longitude, stars, review_count, is_open, attributes, categories
FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)
