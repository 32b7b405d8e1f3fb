WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT *, bid * predicted_ctr AS s FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
r AS (SELECT 'quality' AS policy, request_id, bid, predicted_ctr, s,
             row_number() OVER w AS pos, lead(s) OVER w AS nxt FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY s DESC, bid ASC, cand_seq ASC)
      UNION ALL
      SELECT 'random', request_id, bid, predicted_ctr, s, row_number() OVER w, lead(s) OVER w FROM e
      WINDOW w AS (PARTITION BY request_id ORDER BY md5('42:' || CAST(request_id AS VARCHAR) || ':' || CAST(cand_seq AS VARCHAR)), cand_seq)),
k AS (SELECT policy, request_id, least(bid, coalesce(CASE WHEN pos < 3 THEN nxt END / predicted_ctr + 0.01, 0.10)) AS price
      FROM r WHERE pos <= 3),
d AS (SELECT CAST(q.request_ts AS DATE) AS day, sum(price) FILTER (WHERE policy = 'quality') AS qr,
             sum(price) FILTER (WHERE policy = 'random') AS rr
      FROM k JOIN (SELECT DISTINCT request_id, request_ts FROM ad_requests) q ON k.request_id = q.request_id GROUP BY 1),
l AS (SELECT (qr - rr) / rr AS lift FROM d WHERE rr > 0)
SELECT CAST(count(*) AS BIGINT) AS replicates, avg(lift) AS mean_lift, stddev_pop(lift) AS std_lift,
       min(lift) AS min_lift, max(lift) AS max_lift FROM l
