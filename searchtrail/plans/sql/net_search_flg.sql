-- uses: visitor_days
SELECT fullvisitorid, date, net_search_flg FROM visitor_days
