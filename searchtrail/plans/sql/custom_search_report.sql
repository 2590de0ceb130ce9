-- uses: records, parents
WITH clicked AS (
  SELECT DISTINCT sid, search, sku
  FROM (SELECT sid, search, unnest(products) AS product FROM marked_hits WHERE on_results)
  JOIN parents ON product_sku = product.productSku
  WHERE product.isClick AND sku IS NOT NULL
),
edited AS (
  SELECT sid, search, true AS edited_click, sum(micros) AS edited_micros
  FROM clicked LEFT JOIN bought_skus USING (sid, sku)
  GROUP BY sid, search
)
SELECT search, count(*) AS sessions, sum(click)::BIGINT AS click_sessions,
  sum(net_micros) / 1e6 AS net_revenue,
  count(edited_click) AS edited_click_sessions, sum(edited_micros) / 1e6 AS edited_net_revenue
FROM records LEFT JOIN edited USING (sid, search)
GROUP BY search
