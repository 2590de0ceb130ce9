-- The parent of every SKU, with its number of product lines.
-- uses: all_hits
SELECT
  product.productSku AS product_sku,
  CASE WHEN len(string_split(product_sku, '-')) IN (2, 4)
       THEN regexp_extract_all(product_sku, '(.*)-[0-9A-Z]+', 1)[1]
       ELSE product_sku END AS sku,
  count(*) AS line_count
FROM (SELECT unnest(hit.product) AS product FROM all_hits)
WHERE product.productSku IS NOT NULL
GROUP BY product_sku
