-- The report's measures per visitor and date, in three scopes: over all shards, per report day,
-- and split by whether the shard belongs to the last week.
-- uses: session_totals
SELECT
  CASE WHEN grouping(report_day) = 0 THEN 'day' WHEN grouping(in_week) = 0 THEN 'week' ELSE 'all' END
    AS scope,
  report_day, in_week, fullvisitorid, date,
  coalesce(list_unique(flatten(list(searches))), 0)::BIGINT AS terms,
  sum(micros) / 1e6 AS user_revenue,
  max(CASE WHEN freq > 0 THEN 1::BIGINT END) AS search_flg,
  max(CASE WHEN earning_clicks > 0 THEN 1::BIGINT END) AS net_search_flg,
  search_flg * user_revenue AS search_rvn,
  sum(net_micros) / 1e6 AS net_search_rvn,
  CASE WHEN user_revenue > 0 THEN 1::BIGINT END AS u_conversion,
  search_flg * u_conversion AS u_search_conversion,
  sum(earning_clicks)::BIGINT AS net_clicks
FROM (
  SELECT *, regexp_extract(table_suffix, '_([0-9]+)$', 1) BETWEEN '20240226' AND '20240303' AS in_week
  FROM session_totals
)
GROUP BY fullvisitorid, date, GROUPING SETS ((), (report_day), (in_week))
