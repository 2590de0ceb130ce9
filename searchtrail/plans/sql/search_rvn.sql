-- uses: visitor_days
SELECT fullvisitorid, date, search_rvn FROM visitor_days
