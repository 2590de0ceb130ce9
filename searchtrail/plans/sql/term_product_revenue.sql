-- uses: clicked_pairs
SELECT search, sku, count(*) AS click_sessions, count(*) FILTER (bought) AS buying_sessions,
  sum(micros) / 1e6 AS net_revenue
FROM clicked_pairs
GROUP BY ALL
