SELECT table_suffix, fullvisitorid, visitid, date,
  coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue / 1e6 AS revenue
FROM web_sessions
WHERE regexp_extract(table_suffix, '_([0-9]+)$', 1) BETWEEN '20240226' AND '20240303'
