-- uses: bought_skus
WITH items AS (SELECT sid, sku, count(*) OVER (PARTITION BY sku) AS n FROM bought_skus WHERE sku <> '')
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
  baskets / a.n AS confidence,
  baskets * (SELECT count(DISTINCT sid) FROM items) / (a.n * b.n) AS lift
FROM items AS a JOIN items AS b ON a.sid = b.sid AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n
