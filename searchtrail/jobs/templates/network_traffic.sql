-- One day's eligible traffic per network provider, to spot networks that should be excluded.
SELECT
  geonetwork.networkLocation AS network,
  count(*) AS sessions,
  count(DISTINCT fullvisitorid) AS visitors,
  sum(totals.totalTransactionRevenue) / 1e6 AS revenue
FROM IDENTIFIER(:source)
WHERE shard_day = :date
  AND contains(table_suffix, :date)  -- Implied, but lets Parquet skip the other days.
  AND exists(hits.page.hostname, host -> host RLIKE :hostname)
  AND lower(geonetwork.networkLocation) NOT RLIKE :network
GROUP BY geonetwork.networkLocation
