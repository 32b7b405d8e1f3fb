WITH i AS (SELECT DISTINCT * FROM impressions),
h AS (SELECT *, CAST(ts AS DATE) AS day FROM i)
SELECT a.impression_id,
       (SELECT count(*) FROM h b WHERE b.business_id = a.business_id AND b.day < a.day) AS business_impressions,
       (SELECT CAST(coalesce(sum(click), 0) AS BIGINT) FROM h b WHERE b.business_id = a.business_id AND b.day < a.day) AS business_clicks,
       (SELECT count(*) FROM h b WHERE b.campaign_id = a.campaign_id AND b.day < a.day) AS campaign_impressions,
       (SELECT CAST(coalesce(sum(click), 0) AS BIGINT) FROM h b WHERE b.campaign_id = a.campaign_id AND b.day < a.day) AS campaign_clicks,
       (SELECT count(*) FROM h b WHERE b.user_id = a.user_id AND b.day < a.day) AS user_impressions,
       (SELECT CAST(coalesce(sum(click), 0) AS BIGINT) FROM h b WHERE b.user_id = a.user_id AND b.day < a.day) AS user_clicks,
       (SELECT count(*) FROM h b WHERE b.user_id = a.user_id AND b.campaign_cuisine = a.campaign_cuisine AND b.day < a.day)
           AS user_cuisine_impressions,
       (SELECT CAST(coalesce(sum(click), 0) AS BIGINT) FROM h b
        WHERE b.user_id = a.user_id AND b.campaign_cuisine = a.campaign_cuisine AND b.day < a.day) AS user_cuisine_clicks
FROM h a
