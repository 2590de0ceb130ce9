-- uses: daily_reports
WITH runs AS (
  SELECT
    request_id,
    row_number() OVER (ORDER BY requested_at, request_id) AS turn,
    coalesce(date, strftime(requested_at::DATE - 1, '%Y%m%d')) AS report_day,
    strftime(requested_at::DATE - 8, '%Y%m%d') AS dropped
  FROM refresh_requests
  WHERE job_name = 'update_dashboard_tables' AND (date IS NULL OR (
    regexp_full_match(date, '[0-9]{8}') AND date >= '0001' AND try_strptime(date, '%Y%m%d') IS NOT NULL))
),
survivors AS (
  SELECT * FROM runs AS r
  WHERE NOT EXISTS (
    FROM runs AS later
    WHERE later.turn > r.turn AND later.report_day = r.report_day
       OR later.turn >= r.turn AND later.dropped = r.report_day)
)
SELECT report_day, request_id, count(terms) AS report_rows,
  sum(user_revenue) AS user_revenue, sum(net_search_rvn) AS net_search_rvn
FROM survivors LEFT JOIN daily_reports USING (report_day)
GROUP BY ALL
