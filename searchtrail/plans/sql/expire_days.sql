-- uses: sweep_expired_reports
SELECT report_day, report_day <> '20240225' AS kept, rows_before,
  CASE WHEN report_day <> '20240225' THEN rows_before ELSE 0 END AS rows_after
FROM sweep_expired_reports
