-- Each session once for every configured site whose traffic rules it passes.
SELECT row_number() OVER () AS sid, s.*, totals.totalTransactionRevenue AS micros,
  config_name, total_days
FROM web_sessions AS s
JOIN report_configs AS c
  ON list_bool_or([regexp_matches(hit.page.hostname, c.hostname) FOR hit IN hits])
  AND NOT regexp_matches(lower(geonetwork.networkLocation), c.geonetworklocation)
