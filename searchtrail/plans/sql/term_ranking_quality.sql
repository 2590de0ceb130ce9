-- uses: impressions
SELECT search, count(*) AS listings, count(reciprocal) AS clicked_listings,
  avg(coalesce(reciprocal, 0)) AS mrr, avg(coalesce(gain, 0)) AS ndcg
FROM (
  SELECT
    sid, segment, search,
    max(1 / position) FILTER (clicked) AS reciprocal,
    sum(1 / log2(position + 1)) FILTER (clicked) / sum(1 / log2(ideal + 1)) FILTER (clicked) AS gain
  FROM (SELECT *, row_number() OVER (PARTITION BY sid, segment, clicked) AS ideal FROM impressions)
  GROUP BY ALL
)
GROUP BY search
