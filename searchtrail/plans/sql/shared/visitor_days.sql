-- The report over all shards, flat and with the visitor id.
-- uses: visitor_totals
SELECT * EXCLUDE (scope, report_day, in_week) FROM visitor_totals WHERE scope = 'all'
