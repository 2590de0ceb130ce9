-- uses: impressions
SELECT * EXCLUDE (sid) FROM impressions
