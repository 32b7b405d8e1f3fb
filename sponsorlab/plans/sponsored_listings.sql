WITH c AS (SELECT DISTINCT * FROM auction_candidates),
src AS (SELECT c.request_id * 100 + c.cand_seq AS sid, c.request_id, c.cand_seq, c.business_id, c.campaign_id, c.bid,
               c.bid AS bid_amount, 0.0 AS price_distance, r.request_ts AS ts,
               k.target_city AS campaign_city, k.target_cuisine AS campaign_cuisine
        FROM c JOIN (SELECT DISTINCT * FROM ad_requests) r ON c.request_id = r.request_id
        LEFT JOIN (SELECT DISTINCT * FROM campaigns) k ON c.campaign_id = k.campaign_id),
bz AS (SELECT business_id,
              coalesce(CASE regexp_replace(city, '^\s+|\s+$', '', 'g') WHEN '' THEN NULL
                            WHEN 'St. Louis' THEN 'Saint Louis' WHEN 'St. Petersburg' THEN 'Saint Petersburg'
                            WHEN 'Phx' THEN 'Phoenix' ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END,
                       'Unknown') AS restaurant_city,
              coalesce((SELECT x FROM (SELECT unnest(toks) AS x, generate_subscripts(toks, 1) AS i)
                        ORDER BY length(x) DESC, lower(x) DESC, i LIMIT 1), 'Other') AS restaurant_cuisine
       FROM (SELECT *, coalesce(list_filter(list_transform(string_split(categories, ','),
                                                           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                            lambda x: x <> '' AND lower(x) <> 'restaurants'), []) AS toks
             FROM businesses)),
tk AS (SELECT src.*, coalesce(bz.restaurant_city, 'Unknown') AS restaurant_city,
              coalesce(bz.restaurant_cuisine, 'Other') AS restaurant_cuisine,
              CAST(CASE WHEN hour(src.ts) BETWEEN 5 AND 10 THEN 0 WHEN hour(src.ts) BETWEEN 11 AND 14 THEN 1
                        WHEN hour(src.ts) BETWEEN 15 AND 19 THEN 2 WHEN hour(src.ts) BETWEEN 20 AND 23 THEN 3
                        ELSE 4 END AS VARCHAR) AS time_of_day,
              CAST(isodow(src.ts) - 1 AS VARCHAR) AS day_of_week
       FROM src LEFT JOIN bz ON src.business_id = bz.business_id),
fw AS (SELECT DISTINCT * FROM fm_weights),
lt AS (UNPIVOT (SELECT sid, restaurant_city, restaurant_cuisine, campaign_city, campaign_cuisine, time_of_day, day_of_week FROM tk)
       ON restaurant_city, restaurant_cuisine, campaign_city, campaign_cuisine, time_of_day, day_of_week
       INTO NAME field VALUE token),
lw AS (SELECT lt.sid, fw.w, fw.v FROM lt JOIN fw ON lt.field = fw.field AND lt.token = fw.token),
lin AS (SELECT sid, sum(w) AS sw FROM lw GROUP BY sid),
el AS (SELECT sid, unnest(v) AS x, generate_subscripts(v, 1) AS d FROM lw WHERE v IS NOT NULL),
pd AS (SELECT sid, d, sum(x) AS s, sum(x * x) AS q FROM el GROUP BY sid, d),
pw AS (SELECT sid, 0.5 * sum(s * s - q) AS pair FROM pd GROUP BY sid),
dw AS (SELECT coalesce(max(CASE WHEN field = '__bias__' THEN w END), 0) AS wb,
              coalesce(max(CASE WHEN field = 'ad_position' AND token IS NULL THEN w END), 0) AS wp,
              coalesce(max(CASE WHEN field = 'bid_amount' AND token IS NULL THEN w END), 0) AS wbid,
              coalesce(max(CASE WHEN field = 'price_distance' AND token IS NULL THEN w END), 0) AS wpd FROM fw),
sc AS (SELECT tk.*, dw.wp,
              dw.wb + dw.wbid * coalesce(tk.bid_amount, 0) + dw.wpd * coalesce(tk.price_distance, 0)
                + coalesce(lin.sw, 0) AS base_lin,
              coalesce(pw.pair, 0) AS pair
       FROM tk CROSS JOIN dw LEFT JOIN lin ON tk.sid = lin.sid LEFT JOIN pw ON tk.sid = pw.sid),
s2 AS (SELECT *, 1 / (1 + exp(-(base_lin + wp * 1.0 + pair))) AS p FROM sc),
r AS (SELECT *, row_number() OVER w AS position, lead(bid * p) OVER w AS nxt FROM s2
      WINDOW w AS (PARTITION BY request_id ORDER BY bid * p DESC, bid ASC, cand_seq ASC))
SELECT request_id, cand_seq, business_id, campaign_id, p AS predicted_ctr,
       least(bid, coalesce(nxt / p + 0.01, 0.10)) AS price, CAST(position AS INTEGER) AS position
FROM r
