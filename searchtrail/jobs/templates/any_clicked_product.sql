-- What changes per term if a result click counts for the parent of every product that carries it,
-- and not for the first product of its hit.
WITH clicked AS (
  SELECT DISTINCT session_id, search, parent_sku(product.productSku) AS sku
  FROM IDENTIFIER(:search_hits) LATERAL VIEW explode(products) AS product
  WHERE on_results AND product.isClick
),
edited AS (
  SELECT search, count(DISTINCT session_id) AS click_sessions, sum(micros) / 1e6 AS net_revenue
  FROM clicked LEFT JOIN IDENTIFIER(:purchases) USING (session_id, sku)
  WHERE sku IS NOT NULL
  GROUP BY search
),
unedited AS (
  SELECT search, count(*) AS sessions, sum(click) AS click_sessions,
    sum(net_micros) / 1e6 AS net_revenue
  FROM IDENTIFIER(:records)
  GROUP BY search
)
SELECT unedited.*,
  coalesce(edited.click_sessions, 0) AS edited_click_sessions,
  edited.net_revenue AS edited_net_revenue
FROM unedited LEFT JOIN edited ON edited.search = unedited.search
