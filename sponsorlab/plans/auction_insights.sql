WITH c AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY bid * predicted_ctr DESC, bid, cand_seq) AS position
           FROM (SELECT DISTINCT * FROM auction_candidates) WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
p AS (SELECT request_id, campaign_id, min(position) AS place FROM c GROUP BY ALL),
e AS (SELECT campaign_id, count(*) AS entered FROM p GROUP BY ALL),
m AS (SELECT a.campaign_id, b.campaign_id AS rival_id, count(*) AS shared_requests, count(*) FILTER (WHERE b.place < a.place) AS rival_above,
             count(*) FILTER (WHERE b.place <= 3 AND a.place > 3) AS rival_only
      FROM p a JOIN p b ON a.request_id = b.request_id AND a.campaign_id <> b.campaign_id GROUP BY ALL),
s AS (SELECT a.campaign_id, b.campaign_id AS rival_id, count(*) AS prices_set,
             sum(least(a.bid, b.bid * b.predicted_ctr / a.predicted_ctr + 0.01)) AS spend_set
      FROM c a JOIN c b ON a.request_id = b.request_id AND b.position = a.position + 1 AND a.campaign_id <> b.campaign_id
      WHERE b.position <= 3 GROUP BY ALL)
SELECT campaign_id, rival_id, shared_requests, shared_requests / entered AS overlap_rate, rival_above, rival_only,
       coalesce(prices_set, 0) AS prices_set, coalesce(spend_set, 0) AS spend_set
FROM m JOIN e USING (campaign_id) LEFT JOIN s USING (campaign_id, rival_id)
