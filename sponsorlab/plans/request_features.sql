WITH c AS (SELECT DISTINCT * FROM auction_candidates),
r AS (SELECT * FROM ad_requests WHERE user_id IS NOT NULL),
bz AS (SELECT business_id,
              coalesce(CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL
                            WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                            WHEN 'Phx' THEN 'Phoenix' ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END,
                       'Unknown') AS restaurant_city,
              coalesce((SELECT x FROM (SELECT unnest(toks) AS x, generate_subscripts(toks, 1) AS i)
                        ORDER BY length(x) DESC, lower(x) DESC, i LIMIT 1), 'Other') AS restaurant_cuisine
       FROM (SELECT *, coalesce(list_filter(list_transform(string_split(categories, ','),
                                                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                            lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
             FROM businesses))
SELECT c.request_id, c.cand_seq, r.user_id, c.business_id, c.campaign_id, 1.0 AS ad_position, c.bid AS bid_amount,
       CAST(CASE WHEN hour(r.request_ts) BETWEEN 5 AND 10 THEN 0 WHEN hour(r.request_ts) BETWEEN 11 AND 14 THEN 1
                 WHEN hour(r.request_ts) BETWEEN 15 AND 19 THEN 2 WHEN hour(r.request_ts) BETWEEN 20 AND 23 THEN 3
                 ELSE 4 END AS INTEGER) AS time_of_day,
       CAST(isodow(r.request_ts) - 1 AS INTEGER) AS day_of_week,
       coalesce(bz.restaurant_city, 'Unknown') AS restaurant_city,
       coalesce(bz.restaurant_cuisine, 'Other') AS restaurant_cuisine,
       k.target_city AS campaign_city, k.target_cuisine AS campaign_cuisine
FROM c JOIN r ON c.request_id = r.request_id
LEFT JOIN bz ON c.business_id = bz.business_id
LEFT JOIN campaigns k ON c.campaign_id = k.campaign_id
