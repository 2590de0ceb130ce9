-- One row per search and product in its first listing.
-- uses: marked_hits
WITH listings AS (
  SELECT * FROM marked_hits
  WHERE on_results AND has_products AND NOT has_click
  QUALIFY row_number() OVER (PARTITION BY sid, segment ORDER BY hit_number NULLS FIRST, place) = 1
),
shown AS (
  SELECT sid, fullvisitorid, visitid, date, segment, search, p.productSku AS sku, min(i) AS position
  FROM (SELECT *, unnest(products) AS p, generate_subscripts(products, 1) AS i FROM listings)
  WHERE p.productSku <> ''
  GROUP BY ALL
),
chosen AS (
  SELECT DISTINCT sid, segment, p.productSku AS sku, true AS clicked
  FROM (SELECT *, unnest(products) AS p FROM marked_hits WHERE on_results)
  WHERE p.isClick
)
SELECT shown.*, coalesce(clicked, false) AS clicked FROM shown LEFT JOIN chosen USING (sid, segment, sku)
