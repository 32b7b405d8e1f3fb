WITH u AS (SELECT DISTINCT * FROM budget_updates WHERE budget IS NOT NULL)
SELECT campaign_id, budget, updated_at, update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u)
WHERE rn = 1
