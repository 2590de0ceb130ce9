-- uses: yesterday_sessions AS eligible, search_kpis
SELECT *, '20240303' AS report_day FROM search_kpis
