SELECT campaign_id, date_trunc('hour', event_ts) AS hour, CAST(count(*) AS BIGINT) AS wins, sum(price) AS spend,
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS BIGINT) AS late_wins,
       max(price) AS max_price
FROM (SELECT DISTINCT * FROM win_notices)
GROUP BY campaign_id, date_trunc('hour', event_ts)
