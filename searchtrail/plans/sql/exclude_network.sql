SELECT table_suffix, fullvisitorid, visitid, date,
  coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue / 1e6 AS revenue
FROM web_sessions
WHERE geonetwork.networkLocation NOT ILIKE '%office%'
  AND geonetwork.networkLocation NOT ILIKE '%datacenter%'
