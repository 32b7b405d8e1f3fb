SELECT impression_id, ts, user_id, business_id, campaign_id, campaign_city, campaign_cuisine, ad_position, bid_amount,
       price_distance, y_prob, click, split
FROM (SELECT DISTINCT * FROM impressions)
ORDER BY md5('42:' || CAST(impression_id AS VARCHAR)), impression_id
LIMIT 10000
