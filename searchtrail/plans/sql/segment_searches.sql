-- uses: hit_rows
SELECT fullvisitorid, visitid, date, hit_number, segment FROM hit_rows
