-- uses: visitor_days
SELECT fullvisitorid, date, net_search_rvn FROM visitor_days
