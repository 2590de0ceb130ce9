-- uses: flatten_hits
SELECT fullvisitorid, visitid, date, hit_number, products FROM flatten_hits
