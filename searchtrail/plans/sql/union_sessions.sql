SELECT
  table_suffix, fullvisitorid, visitid, date,
  NULL::VARCHAR AS device_category,
  totals.totalTransactionRevenue / 1e6 AS revenue,
  hits[1].page.pagePath AS first_path,
  hits[1].page.hostname AS first_hostname,
  coalesce(len(hits), 0) AS hit_count,
  coalesce(list_count([hit.eventInfo.eventLabel FOR hit IN hits]), 0) AS labelled_hits,
  coalesce(list_count([hit.eventInfo.eventAction FOR hit IN hits]), 0) AS action_hits
FROM web_sessions
UNION ALL
SELECT
  table_suffix, fullvisitorid, visitid, date,
  device.deviceCategory,
  totals.totalTransactionRevenue / 1e6,
  hits[1].page.pagePath,
  hits[1].page.hostname,
  coalesce(len(hits), 0),
  coalesce(list_count([hit.eventInfo.eventLabel FOR hit IN hits]), 0),
  0
FROM intraday_sessions
