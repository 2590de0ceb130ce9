-- uses: bought_lines
SELECT * EXCLUDE (sid, place, line, micros), micros / 1e6 AS revenue FROM bought_lines
