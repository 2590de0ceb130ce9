-- The digits in each shard's name, and the same as report_day where they name a real day.
SELECT DISTINCT
  table_suffix,
  regexp_extract_all(table_suffix, '.*_([0-9]+)', 1)[1] AS shard_day,
  CASE WHEN length(shard_day) = 8 AND shard_day >= '0001'
        AND try_strptime(shard_day, '%Y%m%d') IS NOT NULL
       THEN shard_day END AS report_day
FROM web_sessions
