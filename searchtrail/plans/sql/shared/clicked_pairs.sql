-- One row per session, term and product clicked, with what the session spent on that product.
-- uses: marked_hits, bought_skus
SELECT c.*, b.sid IS NOT NULL AS bought, b.micros
FROM (
  SELECT DISTINCT sid, fullvisitorid, date, search, sku_clicked AS sku
  FROM marked_hits
  WHERE sku_clicked IS NOT NULL
) AS c
LEFT JOIN bought_skus AS b ON b.sid = c.sid AND b.sku = c.sku
