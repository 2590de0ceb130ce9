-- uses: marked_hits
SELECT fullvisitorid, visitid, date, segment, search, hit_number, on_results, sku_clicked, bounce
FROM marked_hits
