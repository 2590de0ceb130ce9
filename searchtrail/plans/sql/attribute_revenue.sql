-- uses: records
SELECT fullvisitorid, visitid, date, search, net_revenue FROM records
