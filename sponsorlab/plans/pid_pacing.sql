WITH RECURSIVE i AS (SELECT DISTINCT * FROM impressions),
u AS (SELECT DISTINCT * FROM budget_updates WHERE budget IS NOT NULL),
b AS (SELECT campaign_id, budget FROM (SELECT campaign_id, budget, row_number() OVER (PARTITION BY campaign_id
        ORDER BY updated_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1 AND budget > 0),
c AS (SELECT b.* FROM b WHERE campaign_id IN (SELECT campaign_id FROM i)),
d AS (SELECT CAST(k AS INTEGER) AS k, CAST(DATE '2024-01-01' + CAST(k - 1 AS INTEGER) AS DATE) AS day FROM range(1, 92) r(k)),
s AS (SELECT campaign_id, CAST(ts AS DATE) AS day, sum(bid_amount) AS spend FROM i
      WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01' GROUP BY 1, 2),
g AS (SELECT c.campaign_id, c.budget, d.k, d.day, coalesce(s.spend, 0.0) AS spend
      FROM c CROSS JOIN d LEFT JOIN s ON s.campaign_id = c.campaign_id AND s.day = d.day),
f(campaign_id, budget, k, day, spend, m, ii, ep, cum) AS (
  SELECT campaign_id, budget, 0, NULL::DATE, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM c
  UNION ALL
  SELECT f.campaign_id, f.budget, g.k, g.day, g.spend,
         least(3.0, greatest(0.1, f.m + (0.5 * (f.budget / 91 - g.spend) + 0.1 * (f.ii + (f.budget / 91 - g.spend))
                                         + 0.05 * ((f.budget / 91 - g.spend) - f.ep)) / greatest(f.budget / 91, 1e-9))),
         f.ii + (f.budget / 91 - g.spend), f.budget / 91 - g.spend, f.cum + g.spend
  FROM f JOIN g ON g.campaign_id = f.campaign_id AND g.k = f.k + 1)
SELECT campaign_id, day, spend, greatest(budget - cum, 0.0) AS remaining, m AS multiplier FROM f WHERE k >= 1
