-- uses: shards, daily_reports
SELECT report_day, report_day > '20240225' AS kept, count(terms) AS rows_before,
  CASE WHEN kept THEN rows_before ELSE 0 END AS rows_after
FROM (SELECT DISTINCT report_day FROM shards WHERE report_day IS NOT NULL)
LEFT JOIN daily_reports USING (report_day)
GROUP BY report_day
