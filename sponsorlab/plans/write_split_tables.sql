SELECT *, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM impressions)
WHERE split IN ('train', 'val', 'test') AND click IS NOT NULL
