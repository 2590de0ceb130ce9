-- One row per session and search term.
-- uses: marked_hits, clicked_pairs
SELECT
  r.*,
  1::BIGINT AS freq,
  (c.skus IS NOT NULL)::BIGINT AS click,
  coalesce(c.skus, []) AS clicked_skus,
  net_micros,
  net_micros / 1e6 AS net_revenue
FROM (
  SELECT sid, fullvisitorid, visitid, date, search, max(bounce) AS bounce FROM marked_hits GROUP BY ALL
) AS r
LEFT JOIN (
  SELECT sid, search, list(sku ORDER BY sku) AS skus, sum(micros) AS net_micros
  FROM clicked_pairs
  GROUP BY ALL
) AS c USING (sid, search)
