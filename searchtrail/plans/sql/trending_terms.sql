-- uses: records, valid_days
SELECT search, row_number() OVER (ORDER BY growth DESC, recent_sessions DESC, search) AS trend_rank,
  recent_sessions, earlier_sessions, growth
FROM (
  SELECT
    search,
    count(*) FILTER (date BETWEEN '20240226' AND '20240303') AS recent_sessions,
    count(*) FILTER (date BETWEEN '20240219' AND '20240225') AS earlier_sessions,
    (recent_sessions + 1) / (earlier_sessions + 1) AS growth
  FROM records JOIN valid_days USING (date)
  WHERE search <> ''
  GROUP BY search
)
WHERE recent_sessions > earlier_sessions
QUALIFY trend_rank <= 100
