-- uses: records, valid_days
SELECT
  * EXCLUDE (p),
  CASE WHEN p > 0 AND p < 1 THEN
    (rate_after - rate_before) / sqrt(p * (1 - p) * (1 / sessions_before + 1 / sessions_after))
  END AS z_score,
  CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM (
  SELECT
    search,
    count(*) FILTER (date < '20240219') AS sessions_before,
    count(*) FILTER (date >= '20240219') AS sessions_after,
    avg(click) FILTER (date < '20240219') AS rate_before,
    avg(click) FILTER (date >= '20240219') AS rate_after,
    avg(click) AS p
  FROM records JOIN valid_days USING (date)
  GROUP BY search
)
WHERE sessions_before > 0 AND sessions_after > 0
