WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM auction_candidates) WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
o AS (SELECT DISTINCT request_id, campaign_id AS bidder, factor FROM c, (SELECT unnest([0.7, 1.0, 1.3])::DOUBLE AS factor)),
v AS (SELECT o.bidder, o.factor, c.request_id, c.campaign_id, c.cand_seq, c.predicted_ctr,
             CASE WHEN c.campaign_id = o.bidder THEN bid * factor ELSE bid END AS bid FROM o JOIN c USING (request_id)),
r AS (SELECT *, row_number() OVER w AS position, lead(bid * predicted_ctr) OVER w AS following FROM v
      WINDOW w AS (PARTITION BY request_id, bidder, factor ORDER BY bid * predicted_ctr DESC, bid, cand_seq)),
a AS (SELECT bidder AS campaign_id, factor, count(DISTINCT request_id) AS requests, count(*) FILTER (WHERE position <= 3) AS impressions,
             coalesce(sum(predicted_ctr) FILTER (WHERE position <= 3), 0) AS expected_clicks,
             coalesce(sum(CASE WHEN position < 3 AND following IS NOT NULL THEN least(bid, following / predicted_ctr + 0.01)
                               ELSE least(bid, 0.10) END) FILTER (WHERE position <= 3), 0) AS spend
      FROM r WHERE campaign_id = bidder GROUP BY ALL)
SELECT campaign_id, factor, requests, impressions, expected_clicks, spend,
       expected_clicks * coalesce(value_per_click, 5.0) AS revenue,
       expected_clicks * coalesce(value_per_click, 5.0) - spend AS profit
FROM a LEFT JOIN (SELECT DISTINCT * FROM campaigns) USING (campaign_id)
