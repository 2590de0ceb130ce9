-- One row per session and parent SKU bought.
-- uses: bought_lines
SELECT sid, fullvisitorid, visitid, date, sku, sum(micros) AS micros FROM bought_lines GROUP BY ALL
