-- uses: eligible, hit_rows, marked_hits
WITH clicks AS (SELECT * FROM marked_hits WHERE sku_clicked IS NOT NULL),
carts AS (
  SELECT h.* FROM hit_rows AS h SEMI JOIN clicks AS c ON c.sid = h.sid AND c.hit_number < h.hit_number
  WHERE h.action_type = '3'
),
orders AS (
  SELECT h.* FROM hit_rows AS h SEMI JOIN carts AS c ON c.sid = h.sid AND c.hit_number < h.hit_number
  WHERE h.action_type = '6'
)
SELECT
  date,
  count(*) AS sessions,
  count(*) FILTER (sid IN (SELECT sid FROM marked_hits)) AS searched,
  count(*) FILTER (sid IN (SELECT sid FROM clicks)) AS clicked,
  count(*) FILTER (sid IN (SELECT sid FROM carts)) AS carted,
  count(*) FILTER (sid IN (SELECT sid FROM orders)) AS purchased
FROM eligible
GROUP BY date
