WITH i AS (SELECT DISTINCT * FROM impressions WHERE split IN ('train', 'val', 'test')),
s AS (SELECT split, count(*) AS rows, sum(click) AS clicks FROM i GROUP BY split
      UNION ALL
      SELECT 'train_val', count(*), sum(click) FROM i WHERE split IN ('train', 'val'))
SELECT split, CAST(rows AS BIGINT) AS rows, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       CASE WHEN rows > 0 THEN clicks / rows END AS ctr
FROM s
