WITH c AS (SELECT DISTINCT * FROM auction_candidates),
e AS (SELECT *, bid * predicted_ctr AS s FROM c WHERE predicted_ctr > 0 AND NOT isnan(predicted_ctr)),
w AS (SELECT k / 20.0 AS weight FROM range(0, 21) r(k)),
x AS (SELECT e.*, w.weight, pow(bid, 1.0 - w.weight) * pow(predicted_ctr, w.weight) AS ws FROM e CROSS JOIN w),
r AS (SELECT *, row_number() OVER v AS pos, lead(ws) OVER v AS nxt FROM x
      WINDOW v AS (PARTITION BY weight, request_id ORDER BY ws DESC, bid ASC, cand_seq ASC)),
k AS (SELECT weight, predicted_ctr, least(bid, coalesce(CASE WHEN pos < 3 THEN nxt END / predicted_ctr + 0.01, 0.10)) AS price
      FROM r WHERE pos <= 3),
t AS (SELECT weight, sum(price) AS revenue, count(*) AS impressions, sum(predicted_ctr) AS expected_clicks FROM k GROUP BY weight)
SELECT weight, revenue, CAST(impressions AS BIGINT) AS impressions, expected_clicks, expected_clicks / impressions AS ctr,
       weight = (SELECT weight FROM t ORDER BY revenue DESC, weight ASC LIMIT 1) AS is_best
FROM t
