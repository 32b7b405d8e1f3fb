SELECT request_id, cand_seq, business_id, campaign_id, bid,
       CASE WHEN isnan(predicted_ctr) THEN NULL ELSE predicted_ctr END AS predicted_ctr
FROM (SELECT DISTINCT * FROM auction_candidates)
