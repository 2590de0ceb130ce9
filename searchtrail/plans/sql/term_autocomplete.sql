-- uses: records
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY visitors DESC, search) AS suggestion_rank,
  search, visitors
FROM (
  SELECT *, unnest([search[:n] FOR n IN range(1, 11) IF n <= length(search)]) AS typed
  FROM (
    SELECT search, count(DISTINCT fullvisitorid) AS visitors
    FROM records
    WHERE click = 1 AND fullvisitorid IS NOT NULL
    GROUP BY search
  )
)
QUALIFY suggestion_rank <= 5
