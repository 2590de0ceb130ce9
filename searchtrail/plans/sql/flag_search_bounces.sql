-- uses: search_hits
SELECT * EXCLUDE (on_results, sku_clicked) FROM search_hits
