-- The sessions that pass the shop's traffic rules, each row with an id of its own.
SELECT row_number() OVER () AS sid, *, totals.totalTransactionRevenue AS micros
FROM web_sessions
WHERE list_bool_or([regexp_matches(hit.page.hostname, 'shop\.example') FOR hit IN hits])
  AND NOT regexp_matches(lower(geonetwork.networkLocation), 'office|datacenter')
