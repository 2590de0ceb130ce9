-- uses: shards, valid_days
SELECT
  table_suffix, shard_day,
  count(*) AS row_count,
  count(*) FILTER (unkeyed) AS null_keys,
  count(*) FILTER (NOT unkeyed) - count(DISTINCT (fullvisitorid, visitid, date)) FILTER (NOT unkeyed)
    AS repeated_keys,
  count(*) FILTER (day IS NULL) AS bad_dates,
  count(day) FILTER (date IS DISTINCT FROM shard_day) AS other_day,
  count(*) FILTER (numbers = []) AS no_hits,
  count(*) FILTER (numbers IS DISTINCT FROM list_sort(list_distinct(numbers))) AS disordered
FROM (
  SELECT *, fullvisitorid IS NULL OR visitid IS NULL OR date IS NULL AS unkeyed,
    coalesce([hit.hitNumber FOR hit IN hits], []) AS numbers
  FROM web_sessions
)
JOIN shards USING (table_suffix)
LEFT JOIN valid_days USING (date)
GROUP BY ALL
