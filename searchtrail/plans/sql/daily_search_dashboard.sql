-- uses: visitor_days, records
SELECT v.*, searchers / visitors AS search_usage,
  searching_buyers / nullif(searchers, 0) AS search_conversion, click_rate, exit_rate
FROM (
  SELECT date, count(*) AS visitors, count(search_flg) AS searchers, count(u_conversion) AS buyers,
    count(u_search_conversion) AS searching_buyers, sum(user_revenue) AS revenue,
    sum(search_rvn) AS search_revenue, sum(net_search_rvn) AS net_search_revenue
  FROM visitor_days
  GROUP BY date
) AS v
LEFT JOIN (
  SELECT date, avg(click) AS click_rate, avg(coalesce(bounce, 0)) AS exit_rate FROM records GROUP BY date
) AS r ON r.date IS NOT DISTINCT FROM v.date
