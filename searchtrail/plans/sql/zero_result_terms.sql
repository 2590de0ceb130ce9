-- uses: marked_hits
SELECT search, count(*) AS searches, count(stocked) AS served_searches,
  count(*) FILTER (NOT stocked) AS empty_searches, count(bounce) FILTER (NOT stocked) AS empty_exits,
  empty_searches / served_searches AS empty_rate
FROM (
  SELECT sid, segment, search, bool_or(has_products) FILTER (on_results) AS stocked, max(bounce) AS bounce
  FROM marked_hits
  GROUP BY ALL
)
GROUP BY search
HAVING empty_searches > 0
