WITH i AS (SELECT DISTINCT * FROM impressions),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS BIGINT) AS code
      FROM (SELECT DISTINCT token FROM fm_weights WHERE field = 'campaign_cuisine' AND token IS NOT NULL)),
n AS (SELECT CAST(count(*) AS BIGINT) AS size FROM v),
c AS (SELECT i.*, coalesce(v.code, n.size) AS raw, least(greatest(coalesce(v.code, n.size), 0), n.size - 1) AS code
      FROM i LEFT JOIN v ON i.campaign_cuisine = v.token CROSS JOIN n),
k AS (SELECT CAST(count(*) FILTER (WHERE raw <> code) AS BIGINT) AS clamped FROM c)
SELECT impression_id,
       CASE WHEN ad_position IS NULL OR isnan(ad_position) OR isinf(ad_position) THEN 0.0 ELSE CAST(ad_position AS DOUBLE) END AS ad_position,
       CASE WHEN bid_amount IS NULL OR isnan(bid_amount) OR isinf(bid_amount) THEN 0.0 ELSE bid_amount END AS bid_amount,
       CASE WHEN price_distance IS NULL OR isnan(price_distance) OR isinf(price_distance) THEN 0.0 ELSE price_distance END AS price_distance,
       CAST(coalesce(click, 0) AS INTEGER) AS click, CAST(code AS BIGINT) AS cuisine_code, k.clamped
FROM c CROSS JOIN k
