SELECT notice_id, request_id, campaign_id, price, event_ts, received_ts,
       CAST(trunc((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lateness_s,
       CAST(trunc((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) > 3600 AS is_late
FROM (SELECT DISTINCT * FROM win_notices)
