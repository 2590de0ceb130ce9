-- uses: marked_hits, bought_lines, clicked_pairs, parents
WITH credited AS (SELECT sid, sku, count(*) AS terms FROM clicked_pairs GROUP BY ALL),
chosen AS (
  SELECT DISTINCT sid, product_sku, sku
  FROM (SELECT sid, unnest(products) AS p FROM marked_hits WHERE on_results)
  JOIN parents ON product_sku = p.productSku
  WHERE p.isClick
)
SELECT
  date,
  CASE
    WHEN terms > 1 THEN 'credited_repeatedly'
    WHEN terms = 1 THEN 'credited_once'
    WHEN EXISTS (FROM chosen AS c WHERE c.sid = b.sid AND c.product_sku = b.sku) THEN 'missed_not_first'
    WHEN EXISTS (FROM chosen AS c WHERE c.sid = b.sid AND c.sku = b.sku) THEN 'missed_variant'
    WHEN b.sku IS NULL THEN 'no_parent'
    ELSE 'not_clicked'
  END AS treatment,
  count(*) AS line_count,
  sum(micros) / 1e6 AS revenue,
  sum(micros * terms) / 1e6 AS reported_revenue
FROM bought_lines AS b LEFT JOIN credited USING (sid, sku)
GROUP BY ALL
