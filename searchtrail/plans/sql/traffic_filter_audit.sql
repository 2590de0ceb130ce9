SELECT
  date,
  CASE
    WHEN list_bool_or([contains(hit.page.hostname, 'shop.example') FOR hit IN hits]) IS NOT TRUE
      THEN 'other_host'
    WHEN geonetwork.networkLocation IS NULL THEN 'null_network'
    WHEN regexp_matches(lower(geonetwork.networkLocation), 'office|datacenter') THEN 'excluded_network'
    ELSE 'kept'
  END AS outcome,
  count(*) AS sessions,
  count(DISTINCT fullvisitorid) AS visitors,
  sum(totals.totalTransactionRevenue) / 1e6 AS revenue,
  count(*) / sum(count(*)) OVER (PARTITION BY date) AS session_share
FROM web_sessions
GROUP BY date, outcome
