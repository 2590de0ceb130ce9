-- uses: records
SELECT fullvisitorid, date, search, count(*) AS freq, sum(click)::BIGINT AS clicks,
  sum(net_micros) / 1e6 AS net_revenue, sum(bounce)::BIGINT AS bounce
FROM records
GROUP BY ALL
