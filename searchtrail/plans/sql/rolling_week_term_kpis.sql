-- uses: records, valid_days
WITH dated AS (SELECT * FROM records JOIN valid_days USING (date))
SELECT d.search, d.day, count(*) FILTER (r.day = d.day) AS sessions, count(*) AS sessions_7d,
  count(DISTINCT fullvisitorid) AS visitors_7d, avg(click) AS click_rate_7d,
  sum(net_micros) / 1e6 AS net_revenue_7d
FROM (SELECT DISTINCT search, day FROM dated) AS d
JOIN dated AS r ON r.search = d.search AND r.day BETWEEN d.day - 6 AND d.day
GROUP BY d.search, d.day
