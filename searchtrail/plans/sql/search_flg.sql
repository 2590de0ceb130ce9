-- uses: visitor_days
SELECT fullvisitorid, date, search_flg FROM visitor_days
