-- uses: segments
SELECT fullvisitorid, visitid, date, segment, phrase, search, first_hit, hit_count FROM segments
