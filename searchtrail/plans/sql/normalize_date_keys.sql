-- uses: valid_days
SELECT
  fullvisitorid, visitid, date,
  CASE WHEN coalesce(date, '') = '' THEN 'missing' WHEN day IS NULL THEN 'invalid' ELSE 'valid' END
    AS status,
  day::VARCHAR AS iso_day
FROM web_sessions LEFT JOIN valid_days USING (date)
