-- uses: bought_lines, marked_hits
SELECT date, search, count(*) AS line_count, sum(micros) / 1e6 AS revenue
FROM (
  SELECT b.date, b.micros, h.search
  FROM bought_lines AS b
  LEFT JOIN marked_hits AS h ON h.sid = b.sid AND h.sku_clicked = b.sku AND h.hit_number < b.hit_number
  QUALIFY row_number() OVER (PARTITION BY b.sid, b.place, b.line ORDER BY h.hit_number DESC) = 1
)
GROUP BY ALL
