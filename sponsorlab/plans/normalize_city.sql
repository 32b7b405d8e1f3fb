WITH t AS (SELECT business_id, city, regexp_replace(city, '^\s+|\s+$', '', 'g') AS c FROM businesses)
SELECT business_id, city,
       coalesce(CASE c WHEN '' THEN NULL WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                       WHEN 'Phx' THEN 'Phoenix' ELSE c END, 'Unknown') AS city_norm
FROM t
