-- uses: records
SELECT fullvisitorid, visitid, date, search, freq, click, clicked_skus, net_revenue, bounce FROM records
