-- uses: caught_up_sessions AS eligible, daily_reports
SELECT report_day, built_on, count(terms) AS report_rows,
  sum(user_revenue) AS user_revenue, sum(net_search_rvn) AS net_search_rvn
FROM caught_up_days LEFT JOIN daily_reports USING (report_day)
GROUP BY ALL
