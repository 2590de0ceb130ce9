-- uses: shards, eligible
WITH deadlines AS (
  SELECT *, strptime(report_day, '%Y%m%d') + INTERVAL 31 HOUR AS deadline
  FROM shards
  WHERE report_day IS NOT NULL
),
arrivals AS (
  SELECT report_day, count(*) FILTER (landed_at > deadline) AS late_rows
  FROM web_sessions JOIN deadlines USING (table_suffix)
  GROUP BY ALL
),
visitors AS (
  SELECT report_day, fullvisitorid, date, bool_or(landed_at <= deadline) AS on_time,
    sum(micros) FILTER (landed_at <= deadline) AS early_micros, sum(micros) AS micros
  FROM eligible JOIN deadlines USING (table_suffix)
  GROUP BY ALL
)
SELECT report_day, late_rows, late_rows > 0 AS rerun,
  count(*) FILTER (on_time) AS rows_before, count(on_time) AS rows_after,
  sum(early_micros) / 1e6 AS revenue_before, sum(micros) / 1e6 AS revenue_after
FROM arrivals LEFT JOIN visitors USING (report_day)
GROUP BY report_day, late_rows
