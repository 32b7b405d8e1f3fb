WITH c AS (SELECT DISTINCT * FROM auction_candidates),
u AS (SELECT DISTINCT * FROM budget_updates WHERE budget IS NOT NULL),
b AS (SELECT campaign_id, budget FROM (
        SELECT campaign_id, budget,
               row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM u) WHERE rn = 1)
SELECT c.request_id, c.cand_seq, c.campaign_id, c.bid, c.predicted_ctr,
       CASE WHEN b.budget IS NULL THEN NULL ELSE greatest(b.budget, 0.0) END AS budget
FROM c LEFT JOIN b ON c.campaign_id = b.campaign_id
WHERE b.budget IS NULL OR b.budget > 0
