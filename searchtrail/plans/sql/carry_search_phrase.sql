-- uses: hit_rows, segments
SELECT h.fullvisitorid, h.visitid, h.date, hit_number, segment, phrase, search
FROM hit_rows AS h LEFT JOIN segments USING (sid, segment)
