WITH sites AS (
  SELECT *,
    CASE config_name WHEN 'mobile' THEN 'intraday_*' ELSE table_id END AS source,
    config_name = 'desktop' AS by_network,
    replace(concat_ws('.', dest_project_id, dest_dataset_id,
      CASE WHEN config_name = 'desktop' THEN 'networks_{}' ELSE dest_table_id END), '{}', '20240303')
      AS destination,
    config_name <> 'staging' AND total_days > 0 AND count(*) OVER (PARTITION BY destination) = 1
      AS stored
  FROM report_configs
),
sessions AS (
  SELECT 'web_*' AS source, table_suffix, fullvisitorid, date, geonetwork.networkLocation AS network,
    totals.totalTransactionRevenue AS micros, [hit.page.hostname FOR hit IN hits] AS hosts
  FROM web_sessions
  UNION ALL
  SELECT 'intraday_*', table_suffix, fullvisitorid, date, geonetwork.networkLocation,
    totals.totalTransactionRevenue, [hit.page.hostname FOR hit IN hits]
  FROM intraday_sessions
),
totals AS (
  SELECT config_name, sum(micros) / 1e6 AS revenue,
    CASE WHEN by_network THEN count(DISTINCT network) ELSE count(DISTINCT (fullvisitorid, date)) END
      AS row_count
  FROM sites JOIN sessions USING (source)
  WHERE stored AND regexp_extract(table_suffix, '.*_([0-9]+)', 1) = '20240303'
    AND list_bool_or([regexp_matches(host, hostname) FOR host IN hosts])
    AND NOT regexp_matches(lower(network), geonetworklocation)
  GROUP BY config_name, by_network
)
SELECT config_name, destination, stored,
  CASE WHEN stored THEN coalesce(row_count, 0) END AS row_count, revenue
FROM sites LEFT JOIN totals USING (config_name)
