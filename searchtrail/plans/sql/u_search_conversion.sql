-- uses: visitor_days
SELECT fullvisitorid, date, u_search_conversion FROM visitor_days
