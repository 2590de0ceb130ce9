-- uses: marked_hits
SELECT fullvisitorid, visitid, date, segment, search, hit_number FROM marked_hits
