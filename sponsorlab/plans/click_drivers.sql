WITH bz AS (SELECT business_id, stars, categories,
              coalesce(CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL
                            WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                            WHEN 'Phx' THEN 'Phoenix' ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END,
                       'Unknown') AS restaurant_city,
              coalesce((SELECT x FROM (SELECT unnest(toks) AS x, generate_subscripts(toks, 1) AS i)
                        ORDER BY length(x) DESC, lower(x) DESC, i LIMIT 1), 'Other') AS restaurant_cuisine
       FROM (SELECT *, coalesce(list_filter(list_transform(string_split(categories, ','),
                                                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                            lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
             FROM businesses)),
f AS (SELECT i.impression_id, i.ts, i.user_id, i.business_id, coalesce(b.restaurant_city, 'Unknown') AS restaurant_city,
             coalesce(b.restaurant_cuisine, 'Other') AS restaurant_cuisine, i.campaign_id, i.campaign_city, i.campaign_cuisine,
             CASE WHEN hour(ts) BETWEEN 5 AND 10 THEN 0 WHEN hour(ts) BETWEEN 11 AND 14 THEN 1
                  WHEN hour(ts) BETWEEN 15 AND 19 THEN 2 WHEN hour(ts) BETWEEN 20 AND 23 THEN 3 ELSE 4 END AS time_of_day,
             CAST(isodow(ts) - 1 AS INT) AS day_of_week, ad_position, bid_amount, coalesce(b.stars / 5, 0) AS norm_rating,
             CASE WHEN price_distance IS NULL OR isnan(price_distance) THEN 0 ELSE price_distance END AS price_distance,
             CAST(coalesce(trim(p.preferred_cuisine) <> '' AND list_contains(
                 list_transform(string_split(b.categories, ','), lambda x: lower(trim(x))), lower(trim(p.preferred_cuisine))),
                 false) AS INT) AS cuisine_match,
             CAST(hour(ts) BETWEEN 15 AND 19 AS INT) AS is_evening, CAST(isodow(ts) >= 6 AS INT) AS is_weekend, click, split
      FROM (SELECT DISTINCT * FROM impressions) i LEFT JOIN bz b USING (business_id)
      LEFT JOIN user_preferences p ON p.user_id = i.user_id WHERE split IN ('train', 'val', 'test')),
e AS (SELECT *, avg(click) OVER (PARTITION BY ad_position) AS expected FROM f),
l AS (SELECT 'ad_position' AS driver, CAST(ad_position AS VARCHAR) AS value, click, expected FROM e
      UNION ALL SELECT 'cuisine_match', CAST(cuisine_match AS VARCHAR), click, expected FROM e
      UNION ALL SELECT 'time_of_day', CAST(time_of_day AS VARCHAR), click, expected FROM e
      UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), click, expected FROM e
      UNION ALL SELECT 'restaurant_cuisine', restaurant_cuisine, click, expected FROM e
      UNION ALL SELECT 'restaurant_city', restaurant_city, click, expected FROM e)
SELECT driver, value, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks, avg(click) AS ctr,
       sum(expected) AS expected_clicks, CASE WHEN sum(expected) > 0 THEN sum(click) / sum(expected) END AS lift
FROM l GROUP BY driver, value
