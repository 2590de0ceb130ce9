-- uses: eligible
SELECT table_suffix, fullvisitorid, visitid, date, len(hits) AS hit_count, micros / 1e6 AS revenue
FROM eligible
