-- uses: shards
SELECT table_suffix, fullvisitorid, visitid, date,
  coalesce(len(hits), 0) AS hit_count, totals.totalTransactionRevenue / 1e6 AS revenue
FROM web_sessions JOIN shards USING (table_suffix)
WHERE shard_day = '20240303'
