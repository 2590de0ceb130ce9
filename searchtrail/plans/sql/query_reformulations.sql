-- uses: marked_hits
WITH searches AS (
  SELECT sid, segment, search, count(sku_clicked) > 0 AS clicked
  FROM marked_hits
  WHERE search <> ''
  GROUP BY ALL
),
steps AS (
  SELECT search AS from_search, lead(search) OVER visit AS to_search,
    NOT clicked AND lead(clicked) OVER visit AS rescues
  FROM searches
  WINDOW visit AS (PARTITION BY sid ORDER BY segment)
)
SELECT from_search, to_search, count(*) AS transitions, count(*) FILTER (rescues) AS rescued,
  count(*) / sum(count(*)) OVER (PARTITION BY from_search) AS transition_share
FROM steps
WHERE from_search <> to_search
GROUP BY from_search, to_search
