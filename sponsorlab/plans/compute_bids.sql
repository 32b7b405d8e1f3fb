WITH i AS (SELECT DISTINCT * FROM impressions),
k AS (SELECT DISTINCT campaign_id, bid_strategy, value_per_click FROM campaigns),
j AS (SELECT i.impression_id, i.campaign_id, k.bid_strategy, i.y_prob * coalesce(k.value_per_click, 5.0) AS ev,
             CASE k.bid_strategy WHEN 'first_price' THEN 0.7 WHEN 'second_price' THEN 1.0 WHEN 'vcg' THEN 1.0 END AS f
      FROM i JOIN k ON i.campaign_id = k.campaign_id)
SELECT impression_id, campaign_id, bid_strategy, ev AS expected_value, least(greatest(ev * f, 0.01), 50.0) AS bid
FROM j WHERE f IS NOT NULL
