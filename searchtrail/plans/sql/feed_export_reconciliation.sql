WITH fed AS (
  SELECT fullvisitorid, visitid, strftime(hit_time, '%Y%m%d') AS date,
    list_distinct(list(hitnumber)) AS in_feed
  FROM hit_feed
  WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
  GROUP BY ALL
),
exported AS (
  SELECT fullvisitorid, visitid, date,
    list_distinct(flatten(list(coalesce([hit.hitNumber FOR hit IN hits], [])))) AS in_export
  FROM web_sessions
  WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT
  fullvisitorid, visitid, date,
  coalesce(len(in_feed), 0) AS feed_hits,
  coalesce(len(in_export), 0) AS export_hits,
  coalesce(len(list_intersect(in_feed, in_export)), 0) AS shared_hits,
  CASE
    WHEN in_export IS NULL THEN 'feed_only'
    WHEN in_feed IS NULL THEN 'export_only'
    WHEN list_sort(in_feed) = list_sort(in_export) THEN 'match'
    ELSE 'differs'
  END AS status
FROM fed FULL JOIN exported USING (fullvisitorid, visitid, date)
WHERE date IN (SELECT date FROM fed INTERSECT SELECT date FROM exported)
