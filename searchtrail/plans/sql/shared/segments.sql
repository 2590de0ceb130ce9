-- One row per session and search segment.
-- uses: hit_rows, slugs
SELECT s.*, slugs.search
FROM (
  SELECT
    sid, fullvisitorid, visitid, date, segment,
    first(label ORDER BY place) FILTER (is_search) AS phrase,
    first(hit_number ORDER BY place) FILTER (is_search) AS first_hit,
    count(*) AS hit_count
  FROM hit_rows
  WHERE segment > 0
  GROUP BY ALL
) AS s
LEFT JOIN slugs ON slugs.label = s.phrase
