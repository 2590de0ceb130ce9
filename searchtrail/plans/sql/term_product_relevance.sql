-- uses: impressions
SELECT search, sku, count(*) AS impressions, count(*) FILTER (clicked) AS click_count,
  avg(position) AS mean_position, sum(rate) AS expected_clicks,
  click_count / nullif(expected_clicks, 0) AS relevance
FROM (SELECT *, avg(clicked::INT) OVER (PARTITION BY position) AS rate FROM impressions)
GROUP BY search, sku
