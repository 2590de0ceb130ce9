-- uses: search_hits
SELECT * EXCLUDE (on_results, bounce) FROM search_hits
