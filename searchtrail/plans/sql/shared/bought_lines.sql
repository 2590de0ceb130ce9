-- One row per product of each purchase hit.
-- uses: hit_rows, parents
SELECT
  sid, fullvisitorid, visitid, date, hit_number, place, line,
  product.productSku AS product_sku,
  parents.sku,
  product.productQuantity AS quantity,
  product.productQuantity * product.productPrice AS micros
FROM (
  SELECT *, unnest(products) AS product, generate_subscripts(products, 1) AS line
  FROM hit_rows
  WHERE action_type = '6'
)
LEFT JOIN parents ON parents.product_sku = product.productSku
