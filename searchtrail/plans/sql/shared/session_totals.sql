-- Each eligible session with its report day and the sums over its records.
-- uses: eligible, records, shards
SELECT e.* EXCLUDE (hits), shards.report_day, r.* EXCLUDE (sid)
FROM eligible AS e
JOIN shards USING (table_suffix)
LEFT JOIN (
  SELECT
    sid,
    list(search) AS searches,
    count(*) AS freq,
    sum(click) AS clicks,
    sum(bounce) AS bounce,
    sum(net_micros) AS net_micros,
    sum(click) FILTER (net_revenue > 0) AS earning_clicks
  FROM records
  GROUP BY sid
) AS r USING (sid)
