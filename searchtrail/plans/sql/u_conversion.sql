-- uses: visitor_days
SELECT fullvisitorid, date, u_conversion FROM visitor_days
