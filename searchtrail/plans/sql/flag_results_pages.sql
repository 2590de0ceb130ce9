-- uses: search_hits
SELECT * EXCLUDE (sku_clicked, bounce) FROM search_hits
