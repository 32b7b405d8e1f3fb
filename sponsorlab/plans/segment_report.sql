WITH bz AS (SELECT business_id, stars, categories,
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
t AS (SELECT i.impression_id, i.user_id, i.click, i.y_prob AS p, i.campaign_city, i.ad_position, i.bid_amount, i.price_distance,
             coalesce(b.restaurant_cuisine, 'Other') AS restaurant_cuisine
      FROM (SELECT DISTINCT * FROM impressions) i LEFT JOIN bz b USING (business_id) WHERE split = 'test'),
n AS (SELECT impression_id, 'ad_position' AS c, CAST(ad_position AS DOUBLE) AS x FROM t
      UNION ALL SELECT impression_id, 'bid_amount', bid_amount FROM t
      UNION ALL SELECT impression_id, 'price_distance', price_distance FROM t WHERE price_distance IS NOT NULL),
e AS (SELECT c, list_distinct([min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)]) AS edges
      FROM n GROUP BY c),
tc AS (SELECT restaurant_cuisine AS v, count(*) AS k FROM t GROUP BY v HAVING v IS NOT NULL ORDER BY k DESC, v LIMIT 20),
ty AS (SELECT campaign_city AS v, count(*) AS k FROM t GROUP BY v HAVING v IS NOT NULL ORDER BY k DESC, v LIMIT 20),
m AS (SELECT impression_id, 'all' AS segment_col, 'all' AS segment FROM t
      UNION ALL SELECT impression_id, c, 'q' || greatest(len(list_filter(edges, lambda g: g < x)), 1) FROM n JOIN e USING (c)
      UNION ALL SELECT impression_id, 'restaurant_cuisine', v FROM t JOIN tc ON v = restaurant_cuisine WHERE k >= 50
      UNION ALL SELECT impression_id, 'campaign_city', v FROM t JOIN ty ON v = campaign_city WHERE k >= 50),
r AS (SELECT m.segment_col, m.segment, t.*,
             len(list_filter([i * (1.0::DOUBLE / 10) for i in range(1, 10)], lambda g: g <= p)) AS bin FROM m JOIN t USING (impression_id)),
b AS (SELECT segment_col, segment, bin, count(*) AS k, abs(avg(click) - avg(p)) AS gap FROM r GROUP BY ALL),
c AS (SELECT segment_col, segment, sum(k * gap) / sum(k) AS ece FROM b GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY segment_col, segment ORDER BY p)
               + (count(*) OVER (PARTITION BY segment_col, segment, p) - 1) / 2.0 AS rk FROM r),
a AS (SELECT segment_col, segment, count(*) AS n, sum(click) AS pos, sum(rk) FILTER (WHERE click = 1) AS s,
             avg(p) AS mean_pred, avg(click) AS mean_true FROM k GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY segment_col, segment, user_id ORDER BY p DESC, impression_id) AS place,
             row_number() OVER (PARTITION BY segment_col, segment, user_id ORDER BY click DESC) AS ideal
      FROM r WHERE user_id IS NOT NULL),
u AS (SELECT segment_col, segment, user_id, coalesce(sum(click / log2(place + 1)) FILTER (WHERE place <= 10), 0) AS dcg,
             coalesce(sum(click / log2(ideal + 1)) FILTER (WHERE ideal <= 10), 0) AS idcg FROM o GROUP BY ALL HAVING count(*) >= 2),
g AS (SELECT segment_col, segment, avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS user_ndcg FROM u GROUP BY ALL)
SELECT a.segment_col, a.segment, n AS rows, mean_pred, mean_true, ece,
       CASE WHEN pos > 0 AND pos < n THEN (s - pos * (pos + 1) / 2.0) / (pos * (n - pos)) END AS auc, coalesce(user_ndcg, 0) AS user_ndcg
FROM a JOIN c USING (segment_col, segment) LEFT JOIN g USING (segment_col, segment)
