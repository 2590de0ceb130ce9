-- uses: yesterday_sessions
SELECT '20240303' AS report_day, geonetwork.networkLocation AS network, count(*) AS sessions,
  count(DISTINCT fullvisitorid) AS visitors, sum(micros) / 1e6 AS revenue
FROM yesterday_sessions
GROUP BY network
