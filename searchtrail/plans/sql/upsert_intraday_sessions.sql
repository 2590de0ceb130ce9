SELECT * FROM (
  SELECT fullvisitorid, visitid, date, 'daily' AS source, landed_at,
    coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue / 1e6 AS revenue
  FROM web_sessions
  UNION ALL
  SELECT fullvisitorid, visitid, date, 'intraday', landed_at,
    coalesce(len(hits), 0), totals.totalTransactionRevenue / 1e6
  FROM intraday_sessions
)
WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY fullvisitorid, visitid, date
  ORDER BY source, landed_at DESC, hit_count DESC, revenue DESC NULLS LAST)
