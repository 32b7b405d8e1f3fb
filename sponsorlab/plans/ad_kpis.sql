WITH i AS (SELECT DISTINCT * FROM impressions),
biz AS (SELECT business_id, count(*) AS n, sum(click) AS k, sum(bid_amount) AS s FROM i GROUP BY 1)
SELECT 'all' AS section, CAST(NULL AS VARCHAR) AS name, CAST(count(*) AS BIGINT) AS impressions,
       CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr, sum(bid_amount) AS spend,
       CASE WHEN sum(click) > 0 THEN sum(bid_amount) / sum(click) END AS cpc FROM i
UNION ALL
SELECT 'cuisine', campaign_cuisine, CAST(count(*) AS BIGINT), CAST(sum(click) AS BIGINT), sum(click) / count(*),
       sum(bid_amount), CASE WHEN sum(click) > 0 THEN sum(bid_amount) / sum(click) END FROM i GROUP BY campaign_cuisine
UNION ALL
SELECT 'top_business', business_id, CAST(n AS BIGINT), CAST(k AS BIGINT), k / n, s, CASE WHEN k > 0 THEN s / k END
FROM (SELECT * FROM biz ORDER BY k DESC, business_id LIMIT 10)
