-- uses: records
SELECT fullvisitorid, visitid, date, search, clicked_skus FROM records
