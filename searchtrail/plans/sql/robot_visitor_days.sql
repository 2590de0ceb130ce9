-- uses: hit_rows
SELECT
  fullvisitorid, date,
  CASE WHEN sessions >= 10 THEN 'shared_id' WHEN searches >= 20 AND click_hits = 0 THEN 'scraper' END
    AS reason,
  sessions, hit_count, searches, click_hits
FROM (
  SELECT fullvisitorid, date, count(DISTINCT sid) AS sessions, count(*) AS hit_count,
    count(*) FILTER (is_search) AS searches, count(*) FILTER (has_click) AS click_hits
  FROM hit_rows
  GROUP BY ALL
)
WHERE fullvisitorid IS NOT NULL AND reason IS NOT NULL
