-- uses: records
SELECT word, count(DISTINCT search) AS terms, count(*) AS records, avg(click) AS click_rate,
  avg(coalesce(bounce, 0)) AS exit_rate, sum(net_micros) / 1e6 AS net_revenue
FROM (SELECT *, unnest(list_distinct(string_split(search, '-'))) AS word FROM records WHERE search <> '')
GROUP BY word
