-- The rows of each day's report, flat.
-- uses: visitor_totals
SELECT * EXCLUDE (scope, in_week, fullvisitorid)
FROM visitor_totals
WHERE scope = 'day' AND report_day IS NOT NULL
