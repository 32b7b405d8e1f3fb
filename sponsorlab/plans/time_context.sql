WITH i AS (SELECT DISTINCT impression_id, ts FROM impressions)
SELECT impression_id,
       CAST(CASE WHEN hour(ts) BETWEEN 5 AND 10 THEN 0 WHEN hour(ts) BETWEEN 11 AND 14 THEN 1
                 WHEN hour(ts) BETWEEN 15 AND 19 THEN 2 WHEN hour(ts) BETWEEN 20 AND 23 THEN 3 ELSE 4 END AS INTEGER)
         AS time_of_day,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM i
