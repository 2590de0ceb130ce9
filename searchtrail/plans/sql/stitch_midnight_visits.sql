-- uses: valid_days
WITH kept AS (
  SELECT fullvisitorid, visitid, day,
    coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue AS micros
  FROM web_sessions JOIN valid_days USING (date)
  WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY fullvisitorid, visitid, day
    ORDER BY landed_at DESC, hit_count DESC, micros DESC NULLS LAST)
),
marked AS (
  SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY fullvisitorid, visitid ORDER BY day)
    AS opens
  FROM kept
),
numbered AS (
  SELECT *, max(day) FILTER (opens) OVER (PARTITION BY fullvisitorid, visitid ORDER BY day) AS first_day
  FROM marked
)
SELECT fullvisitorid, visitid, first_day, max(day) AS last_day,
  sum(hit_count)::BIGINT AS hit_count, sum(micros) / 1e6 AS revenue
FROM numbered
GROUP BY ALL
