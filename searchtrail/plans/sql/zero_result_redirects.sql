-- uses: marked_hits
WITH searches AS (
  SELECT sid, fullvisitorid, segment, search, count(sku_clicked) > 0 AS clicked,
    NOT bool_or(has_products) FILTER (on_results) AS found_nothing
  FROM marked_hits
  WHERE search <> ''
  GROUP BY ALL
),
steps AS (
  SELECT fullvisitorid, search, found_nothing,
    lead(search) OVER visit AS redirect, lead(clicked) OVER visit AS rescues,
    avg(found_nothing::INT) OVER (PARTITION BY search) AS empty_rate
  FROM searches
  WINDOW visit AS (PARTITION BY sid ORDER BY segment)
)
SELECT search, redirect, count(*) AS rescues,
  count(*) / sum(count(*)) OVER (PARTITION BY search) AS rescue_share,
  count(DISTINCT fullvisitorid) AS visitors, empty_rate
FROM steps
WHERE found_nothing AND steps.rescues AND search <> redirect AND empty_rate >= 0.8
GROUP BY search, redirect, empty_rate
QUALIFY row_number() OVER (PARTITION BY search ORDER BY count(*) DESC, redirect) = 1
