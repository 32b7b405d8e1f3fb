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
       CROSS JOIN m_a),
rv AS (SELECT *, try_strptime("date", '%Y-%m-%d %H:%M:%S') AS review_ts FROM (SELECT DISTINCT * FROM reviews)),
ur AS (SELECT * FROM rv WHERE review_ts IS NOT NULL),
pu AS (SELECT user_id, count(*) AS n, avg(stars) AS avg_s FROM ur GROUP BY 1),
g AS (SELECT avg(stars) AS g_avg, max(review_ts) AS as_of FROM ur),
up AS (SELECT u.user_id, CAST(coalesce(pu.n, 0) AS BIGINT) AS review_count,
              coalesce(pu.avg_s, g.g_avg, 3.5) AS avg_rating_given,
              ln(1 + CAST(coalesce(pu.n, 0) AS DOUBLE)) AS log_review_count,
              floor((epoch_us(g.as_of) - epoch_us(coalesce(try_strptime(u.member_since, '%Y-%m-%d %H:%M:%S'),
                                                           try_strptime(u.member_since, '%Y-%m-%d'))))
                    / 86400000000.0) / 365.25 AS account_age_years
       FROM users u LEFT JOIN pu ON u.user_id = pu.user_id CROSS JOIN g),
j AS (SELECT ur.user_id, bf.primary_cuisine FROM ur JOIN bf ON ur.business_id = bf.business_id),
nn AS (SELECT user_id, primary_cuisine, count(*) AS k FROM j GROUP BY 1, 2),
top AS (SELECT user_id, primary_cuisine AS top_cuisine FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY k DESC, primary_cuisine) AS rn FROM nn) WHERE rn = 1),
cu AS (SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT primary_cuisine AS token FROM bf UNION SELECT 'Other')),
ci AS (SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT city AS token FROM bf UNION SELECT 'Unknown')),
imp AS (SELECT DISTINCT impression_id, business_id, user_id FROM impressions)
SELECT imp.impression_id,
       coalesce(bf.rating_vs_city_avg, 0.0) AS fe_rating_vs_city_avg,
       coalesce(bf.log_review_count, 0.0) AS fe_restaurant_log_review_count,
       coalesce(bf.price_range, 2.0) AS fe_price_range,
       CAST(coalesce(bf.price_missing, 1) AS INTEGER) AS fe_price_missing,
       coalesce(cuc.idx, (SELECT idx FROM cu WHERE token = 'Other')) AS fe_primary_cuisine_idx,
       coalesce(cic.idx, (SELECT idx FROM ci WHERE token = 'Unknown')) AS fe_city_idx,
       coalesce(up.avg_rating_given, 3.5) AS fe_avg_rating_given,
       coalesce(up.log_review_count, 0.0) AS fe_user_log_review_count,
       CASE WHEN up.user_id IS NULL THEN 0.0 ELSE up.account_age_years END AS fe_account_age_years,
       coalesce(pc.idx, (SELECT idx FROM cu WHERE token = 'Other')) AS fe_top_cuisine_preference_idx
FROM imp
LEFT JOIN bf ON imp.business_id = bf.business_id
LEFT JOIN cu cuc ON bf.primary_cuisine = cuc.token
LEFT JOIN ci cic ON bf.city = cic.token
LEFT JOIN up ON imp.user_id = up.user_id
LEFT JOIN top ON imp.user_id = top.user_id
LEFT JOIN cu pc ON top.top_cuisine = pc.token
