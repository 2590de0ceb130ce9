-- uses: flatten_hits
SELECT fullvisitorid, visitid, date, hit_number, search_label FROM flatten_hits
