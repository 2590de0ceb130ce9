-- uses: visitor_days, valid_days
SELECT
  date_trunc('week', day)::DATE AS week_start,
  count(search_flg) AS searcher_days,
  count(*) - count(search_flg) AS other_days,
  avg(coalesce(u_conversion, 0)) FILTER (search_flg = 1) AS searcher_conversion,
  avg(coalesce(u_conversion, 0)) FILTER (search_flg IS NULL) AS other_conversion,
  avg(coalesce(user_revenue, 0)) FILTER (search_flg = 1) AS searcher_revenue,
  avg(coalesce(user_revenue, 0)) FILTER (search_flg IS NULL) AS other_revenue,
  searcher_conversion / nullif(other_conversion, 0) AS lift
FROM visitor_days JOIN valid_days USING (date)
GROUP BY week_start
