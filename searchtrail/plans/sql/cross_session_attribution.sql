-- uses: bought_skus, clicked_pairs, valid_days
WITH touches AS (
  SELECT DISTINCT b.sid, b.sku, b.micros, c.search, b.day - c.day AS lag_days
  FROM (FROM bought_skus JOIN valid_days USING (date)) AS b
  JOIN (FROM clicked_pairs JOIN valid_days USING (date)) AS c USING (fullvisitorid, sku)
  WHERE b.micros IS NOT NULL AND b.day - c.day BETWEEN 0 AND 7
),
latest AS (FROM touches QUALIFY lag_days = min(lag_days) OVER (PARTITION BY sid, sku))
SELECT search, lag_days, count(*) AS purchases, sum(share) / 1e6 AS revenue
FROM (SELECT *, micros / count(*) OVER (PARTITION BY sid, sku) AS share FROM latest)
GROUP BY ALL
