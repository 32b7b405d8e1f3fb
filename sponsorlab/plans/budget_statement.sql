WITH n AS (SELECT DISTINCT * FROM win_notices),
d AS (SELECT campaign_id, CAST(event_ts AS DATE) AS day, count(*) AS wins, sum(price) AS spend,
             coalesce(sum(price) FILTER (WHERE CAST(received_ts AS DATE) > CAST(event_ts AS DATE)), 0) AS late_spend
      FROM n GROUP BY ALL),
t AS (SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY day) AS total_spend,
             (SELECT arg_max(budget, (updated_at, update_id)) FROM budget_updates u
              WHERE u.campaign_id = d.campaign_id AND CAST(updated_at AS DATE) <= day AND budget IS NOT NULL) AS budget FROM d)
SELECT *, CASE WHEN budget > 0 THEN total_spend / budget END AS budget_utilization,
       CASE WHEN budget IS NOT NULL THEN greatest(total_spend - greatest(budget, 0), 0) END AS overspend
FROM t
