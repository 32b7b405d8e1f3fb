WITH src AS (SELECT *, impression_id AS sid FROM (SELECT DISTINCT * FROM impressions) WHERE split = 'test'),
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
act AS (SELECT user_id, count(*) AS a FROM (SELECT DISTINCT * FROM impressions) WHERE split = 'train' AND user_id IS NOT NULL GROUP BY user_id),
s2 AS (SELECT sc.*, coalesce(act.a, 0) AS activity, 1 / (1 + exp(-(base_lin + wp * CAST(ad_position AS DOUBLE) + pair))) AS fm FROM sc LEFT JOIN act ON sc.user_id = act.user_id),
nn AS (SELECT count(*) AS n FROM s2),
rk AS (SELECT s2.*, row_number() OVER (ORDER BY activity, impression_id) AS r FROM s2),
top10 AS (SELECT campaign_cuisine FROM s2 WHERE campaign_cuisine IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, campaign_cuisine LIMIT 10),
l AS (SELECT 'activity' AS kind, CAST(CAST(CASE WHEN nn.n <= 1 THEN 1 ELSE greatest(1, ceil((r - 1) * 3.0 / (nn.n - 1))) END AS INTEGER) AS VARCHAR) AS segment, click, y_prob, fm FROM rk CROSS JOIN nn
      UNION ALL SELECT 'cuisine', campaign_cuisine, click, y_prob, fm FROM s2 WHERE campaign_cuisine IN (SELECT campaign_cuisine FROM top10)),
ar AS (SELECT *, rank() OVER (PARTITION BY kind, segment ORDER BY fm)
                 + (count(*) OVER (PARTITION BY kind, segment, fm) - 1) / 2.0 AS rf,
                 rank() OVER (PARTITION BY kind, segment ORDER BY y_prob)
                 + (count(*) OVER (PARTITION BY kind, segment, y_prob) - 1) / 2.0 AS rl FROM l),
au AS (SELECT kind, segment, CAST(count(*) AS BIGINT) AS rows, sum(click) AS p, sum(1 - click) AS n,
              sum(CASE WHEN click = 1 THEN rf ELSE 0 END) AS sf, sum(CASE WHEN click = 1 THEN rl ELSE 0 END) AS sl
       FROM ar GROUP BY kind, segment)
SELECT kind, segment, rows,
       CASE WHEN p > 0 AND n > 0 THEN (sf - p * (p + 1) / 2.0) / (p * n) END AS auc_fm,
       CASE WHEN p > 0 AND n > 0 THEN (sl - p * (p + 1) / 2.0) / (p * n) END AS auc_logged,
       CASE WHEN p > 0 AND n > 0 THEN (sf - p * (p + 1) / 2.0) / (p * n) - (sl - p * (p + 1) / 2.0) / (p * n) END AS gain
FROM au
