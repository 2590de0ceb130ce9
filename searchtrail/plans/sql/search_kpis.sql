-- uses: visitor_days, visitor_day_rollup
SELECT v.date, v.user_revenue, struct_pack(
  search_data,
  search_flg, net_search_flg, search_rvn, net_search_rvn, u_conversion, u_search_conversion, net_clicks
) AS results
FROM visitor_days AS v
JOIN visitor_day_rollup AS r
  ON r.fullvisitorid IS NOT DISTINCT FROM v.fullvisitorid AND r.date IS NOT DISTINCT FROM v.date
