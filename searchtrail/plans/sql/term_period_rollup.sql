-- uses: records, valid_days
SELECT
  grain,
  CASE grain WHEN 'week' THEN date_trunc('week', day) WHEN 'month' THEN date_trunc('month', day) END::DATE
    AS period_start,
  search,
  count(*) AS records,
  count(DISTINCT fullvisitorid) AS visitors,
  count(*) FILTER (click = 1) AS clicked,
  count(bounce) AS exited,
  sum(net_micros) / 1e6 AS net_revenue
FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM records JOIN valid_days USING (date))
GROUP BY grain, period_start, ROLLUP (search)
