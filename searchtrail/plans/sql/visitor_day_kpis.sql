-- uses: visitor_days
SELECT * EXCLUDE (terms) FROM visitor_days
