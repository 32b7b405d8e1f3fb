WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT *, bid * predicted_ctr AS s FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
r AS (SELECT 'quality' AS policy, request_id, bid, predicted_ctr, s,
             row_number() OVER w AS pos, lead(s) OVER w AS nxt FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY s DESC, bid ASC, cand_seq ASC)
      UNION ALL
      SELECT 'bid', request_id, bid, predicted_ctr, s, row_number() OVER w, lead(s) OVER w FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY bid DESC, cand_seq ASC)
      UNION ALL
      SELECT 'ctr', request_id, bid, predicted_ctr, s, row_number() OVER w, lead(s) OVER w FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY predicted_ctr DESC, cand_seq ASC)
      UNION ALL
      SELECT 'random', request_id, bid, predicted_ctr, s, row_number() OVER w, lead(s) OVER w FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY md5('42:' || CAST(request_id AS VARCHAR) || ':' || CAST(cand_seq AS VARCHAR)), cand_seq)),
k AS (SELECT policy, request_id, predicted_ctr,
             least(bid, coalesce(CASE WHEN pos < 3 THEN nxt END / predicted_ctr + 0.01, 0.10)) AS price
      FROM r WHERE pos <= 3),
t AS (SELECT policy, count(DISTINCT request_id) AS requests, count(*) AS impressions, sum(price) AS revenue,
             sum(predicted_ctr) AS expected_clicks FROM k GROUP BY policy)
SELECT policy, CAST(requests AS BIGINT) AS requests, CAST(impressions AS BIGINT) AS impressions, revenue, expected_clicks,
       expected_clicks / impressions AS ctr,
       CASE WHEN (SELECT revenue FROM t WHERE policy = 'random') <> 0
            THEN (revenue - (SELECT revenue FROM t WHERE policy = 'random')) / (SELECT revenue FROM t WHERE policy = 'random') END
         AS lift_vs_random
FROM t
