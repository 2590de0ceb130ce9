SELECT table_suffix, fullvisitorid, visitid, date,
  coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue / 1e6 AS revenue
FROM web_sessions
WHERE list_bool_or([contains(hit.page.hostname, 'shop.example') FOR hit IN hits])
