-- uses: visitor_days
SELECT fullvisitorid, date, net_clicks FROM visitor_days
