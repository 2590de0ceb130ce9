-- uses: visitor_days, visitor_term_stats
SELECT v.fullvisitorid, v.date, user_revenue, coalesce(entries, []) AS search_data
FROM visitor_days AS v
LEFT JOIN (
  SELECT fullvisitorid, date,
    list(struct_pack(search, freq, clicks, net_revenue, bounce) ORDER BY search) AS entries
  FROM visitor_term_stats
  GROUP BY ALL
) AS t ON t.fullvisitorid IS NOT DISTINCT FROM v.fullvisitorid AND t.date IS NOT DISTINCT FROM v.date
