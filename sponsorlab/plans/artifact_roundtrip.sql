WITH b AS (SELECT *, list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_toks
      FROM businesses),
r AS (SELECT *, coalesce(list_filter(raw_toks, lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
      FROM b WHERE coalesce(len(list_filter(raw_toks, lambda x: lower(x) = 'restaurants')) > 0, false)),
rc AS (SELECT *,
              coalesce((SELECT x FROM (SELECT unnest(toks) AS x, generate_subscripts(toks, 1) AS i)
                        ORDER BY length(x) DESC, lower(x) DESC, i LIMIT 1), 'Other') AS cuisine_raw,
              coalesce(CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL
                            WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                            WHEN 'Phx' THEN 'Phoenix' ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END,
                       'Unknown') AS city_n,
              regexp_replace(regexp_replace(regexp_replace(attributes['RestaurantsPriceRange2'], '^\s+|\s+$', '', 'g'),
                                            '^''+|''+$', '', 'g'), '^"+|"+$', '', 'g') AS price_s
       FROM r),
cc AS (SELECT cuisine_raw, count(*) AS n FROM rc GROUP BY 1),
rb AS (SELECT rc.*, cc.n AS cuisine_count, CASE WHEN cc.n < 50 THEN 'Other' ELSE rc.cuisine_raw END AS cuisine,
              CASE WHEN regexp_matches(price_s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN trunc(CAST(price_s AS DOUBLE)) END AS parsed_price
       FROM rc JOIN cc USING (cuisine_raw)),
cm AS (SELECT city_n, avg(stars) AS city_avg FROM rb GROUP BY 1),
m_cc AS (SELECT city_n, cuisine, median(parsed_price) AS m FROM rb GROUP BY 1, 2),
m_c AS (SELECT city_n, median(parsed_price) AS m FROM rb GROUP BY 1),
m_q AS (SELECT cuisine, median(parsed_price) AS m FROM rb GROUP BY 1),
m_a AS (SELECT median(parsed_price) AS m FROM rb),
bf AS (SELECT rb.business_id, rb.city_n AS city, rb.cuisine AS primary_cuisine, rb.stars,
              rb.stars - cm.city_avg AS rating_vs_city_avg,
              coalesce(ln(1 + greatest(CAST(rb.review_count AS DOUBLE), 0.0)), 0.0) AS log_review_count,
              coalesce(rb.parsed_price, m_cc.m, m_c.m, m_q.m, m_a.m, 2.0) AS price_range,
              CAST(CASE WHEN rb.parsed_price IS NULL THEN 1 ELSE 0 END AS INTEGER) AS price_missing
       FROM rb JOIN cm ON rb.city_n = cm.city_n
       LEFT JOIN m_cc ON rb.city_n = m_cc.city_n AND rb.cuisine = m_cc.cuisine
       LEFT JOIN m_c ON rb.city_n = m_c.city_n
       LEFT JOIN m_q ON rb.cuisine = m_q.cuisine
       CROSS JOIN m_a)
SELECT business_id, city, primary_cuisine, stars, rating_vs_city_avg, log_review_count, price_range, price_missing FROM bf
