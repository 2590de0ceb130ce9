-- uses: eligible, bought_lines
SELECT
  fullvisitorid, visitid, date, revenue AS declared_revenue, coalesce(n, 0) AS line_count, line_revenue,
  CASE
    WHEN revenue IS NULL THEN 'no_total'
    WHEN line_revenue IS NULL THEN 'no_lines'
    WHEN abs(revenue - line_revenue) < 0.005 THEN 'match'
    WHEN revenue > line_revenue THEN 'total_higher'
    ELSE 'lines_higher'
  END AS status
FROM (SELECT *, micros / 1e6 AS revenue FROM eligible)
LEFT JOIN (SELECT sid, count(*) AS n, sum(micros) / 1e6 AS line_revenue FROM bought_lines GROUP BY sid)
  USING (sid)
WHERE revenue IS NOT NULL OR n > 0
