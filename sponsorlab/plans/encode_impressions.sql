WITH i AS (SELECT DISTINCT * FROM impressions),
v AS (SELECT 'campaign_id' AS f, campaign_id AS token FROM i WHERE split = 'train' AND campaign_id IS NOT NULL
      UNION SELECT 'campaign_city', campaign_city FROM i WHERE split = 'train' AND campaign_city IS NOT NULL
      UNION SELECT 'campaign_cuisine', campaign_cuisine FROM i WHERE split = 'train' AND campaign_cuisine IS NOT NULL),
c AS (SELECT f, token, row_number() OVER (PARTITION BY f ORDER BY token) - 1 AS code, count(*) OVER (PARTITION BY f) AS n FROM v),
n AS (SELECT f, max(n) AS n FROM c GROUP BY f)
SELECT i.impression_id, i.split, i.click,
       CAST(coalesce(a.code, (SELECT n FROM n WHERE f = 'campaign_id'), 0) AS BIGINT) AS campaign_id_code,
       CAST(coalesce(b.code, (SELECT n FROM n WHERE f = 'campaign_city'), 0) AS BIGINT) AS campaign_city_code,
       CAST(coalesce(d.code, (SELECT n FROM n WHERE f = 'campaign_cuisine'), 0) AS BIGINT) AS campaign_cuisine_code,
       CASE WHEN isnan(CAST(ad_position AS DOUBLE)) THEN 0.0 ELSE coalesce(CAST(ad_position AS DOUBLE), 0.0) END AS ad_position,
       CASE WHEN bid_amount IS NULL OR isnan(bid_amount) OR isinf(bid_amount) THEN 0.0 ELSE bid_amount END AS bid_amount,
       CASE WHEN price_distance IS NULL OR isnan(price_distance) OR isinf(price_distance) THEN 0.0 ELSE price_distance END AS price_distance
FROM i
LEFT JOIN c a ON a.f = 'campaign_id' AND a.token = i.campaign_id
LEFT JOIN c b ON b.f = 'campaign_city' AND b.token = i.campaign_city
LEFT JOIN c d ON d.f = 'campaign_cuisine' AND d.token = i.campaign_cuisine
