WITH RECURSIVE n AS (SELECT DISTINCT * FROM win_notices),
u AS (SELECT DISTINCT * FROM budget_updates WHERE budget IS NOT NULL),
b AS (SELECT campaign_id, greatest(budget, 0.0) AS budget FROM (SELECT campaign_id, budget, row_number() OVER (PARTITION BY campaign_id
        ORDER BY updated_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1),
o AS (SELECT n.*, b.budget, row_number() OVER (PARTITION BY n.campaign_id ORDER BY event_ts, notice_id) AS i
      FROM n JOIN b ON n.campaign_id = b.campaign_id),
f(campaign_id, i, notice_id, event_ts, price, accepted, bal) AS (
  SELECT campaign_id, i, notice_id, event_ts, price, budget >= price,
         CASE WHEN budget >= price THEN budget - price ELSE budget END FROM o WHERE i = 1
  UNION ALL
  SELECT o.campaign_id, o.i, o.notice_id, o.event_ts, o.price, f.bal >= o.price,
         CASE WHEN f.bal >= o.price THEN f.bal - o.price ELSE f.bal END
  FROM f JOIN o ON o.campaign_id = f.campaign_id AND o.i = f.i + 1)
SELECT notice_id, campaign_id, event_ts, price, accepted, bal AS balance_after FROM f
UNION ALL
SELECT notice_id, campaign_id, event_ts, price, true, CAST(NULL AS DOUBLE)
FROM n WHERE campaign_id NOT IN (SELECT campaign_id FROM b)
