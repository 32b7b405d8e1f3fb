WITH i AS (SELECT DISTINCT * FROM impressions),
top5 AS (SELECT campaign_cuisine FROM i WHERE split = 'train' AND campaign_cuisine IS NOT NULL
         GROUP BY campaign_cuisine ORDER BY count(*) DESC, campaign_cuisine LIMIT 5),
t AS (SELECT i.*, CASE WHEN i.campaign_cuisine IN (SELECT campaign_cuisine FROM top5) THEN 'top5' ELSE 'rest' END AS cs,
             CAST(ad_position AS VARCHAR) AS ps
      FROM i WHERE split = 'test'),
l AS (SELECT 'cuisine' AS slice_kind, cs AS slice, click, y_prob FROM t
      UNION ALL SELECT 'position', ps, click, y_prob FROM t),
ar AS (SELECT *, rank() OVER (PARTITION BY slice_kind, slice ORDER BY y_prob)
                 + (count(*) OVER (PARTITION BY slice_kind, slice, y_prob) - 1) / 2.0 AS avg_rank FROM l)
SELECT slice_kind, slice, CAST(count(*) AS BIGINT) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
       CASE WHEN sum(click) > 0 AND sum(1 - click) > 0
            THEN (sum(CASE WHEN click = 1 THEN avg_rank ELSE 0 END) - sum(click) * (sum(click) + 1) / 2.0)
                 / (sum(click) * sum(1 - click)) END AS auc
FROM ar GROUP BY slice_kind, slice
