-- uses: robot_visitor_days, visitor_totals
WITH stored AS (
  SELECT report_day, fullvisitorid, 1 AS session, NULL AS terms
  FROM web_sessions JOIN shards USING (table_suffix)
  UNION ALL
  SELECT report_day, fullvisitorid, NULL, terms
  FROM visitor_totals
  WHERE scope = 'day' AND report_day IS NOT NULL
),
scrapers AS (
  SELECT DISTINCT fullvisitorid, reason FROM robot_visitor_days WHERE reason = 'scraper'
)
SELECT report_day,
  count(session) AS sessions_before, count(session) FILTER (reason IS NULL) AS sessions_after,
  count(terms) AS rows_before, count(terms) FILTER (reason IS NULL) AS rows_after,
  coalesce(sum(terms), 0)::BIGINT AS terms_before,
  coalesce(sum(terms) FILTER (reason IS NULL), 0)::BIGINT AS terms_after
FROM stored LEFT JOIN scrapers USING (fullvisitorid)
GROUP BY report_day
