-- uses: daily_reports
SELECT report_day, count(terms) AS report_rows, count(search_flg) AS searchers,
  coalesce(sum(terms), 0)::BIGINT AS term_rows,
  sum(user_revenue) AS user_revenue, sum(net_search_rvn) AS net_search_rvn
FROM (SELECT strftime(DATE '2024-02-05' + range::INT, '%Y%m%d') AS report_day FROM range(28))
LEFT JOIN daily_reports USING (report_day)
GROUP BY ALL
