-- uses: records
SELECT
  date, search,
  count(*) AS sessions,
  count(DISTINCT fullvisitorid) AS visitors,
  count(*) FILTER (click = 1) AS click_sessions,
  count(bounce) AS exit_sessions,
  count(*) FILTER (records.net_revenue > 0) AS buying_sessions,
  sum(net_micros) / 1e6 AS net_revenue,
  click_sessions / sessions AS click_rate,
  exit_sessions / sessions AS exit_rate
FROM records
GROUP BY date, search
