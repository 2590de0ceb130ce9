-- uses: visitor_totals
SELECT * EXCLUDE (scope, report_day, in_week, fullvisitorid)
FROM visitor_totals
WHERE scope = 'week' AND in_week
