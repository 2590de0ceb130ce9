-- uses: site_sessions AS eligible, session_totals
SELECT
  config_name, report_day,
  count(DISTINCT (fullvisitorid, date)) AS report_rows,
  count(DISTINCT (fullvisitorid, date)) FILTER (freq > 0) AS searchers,
  sum(micros) / 1e6 AS user_revenue,
  sum(net_micros) / 1e6 AS net_search_rvn
FROM session_totals
WHERE DATE '2024-03-04' - strptime(report_day, '%Y%m%d')::DATE BETWEEN 1 AND total_days
GROUP BY ALL
