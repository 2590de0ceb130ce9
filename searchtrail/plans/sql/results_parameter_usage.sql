-- uses: marked_hits
WITH pieces AS (
  SELECT *, unnest(string_split(split_part(page_path[strpos(page_path, '?') + 1:], '#', 1), '&')) AS piece
  FROM marked_hits
  WHERE on_results AND contains(page_path, '?')
),
pairs AS (
  SELECT DISTINCT sid, place, search, sku_clicked, lower(split_part(piece, '=', 1)) AS param_name,
    piece[length(split_part(piece, '=', 1)) + 2:] AS param_value
  FROM pieces
)
SELECT param_name, param_value, count(*) AS hit_count, count(sku_clicked) AS click_hits,
  count(DISTINCT search) AS terms
FROM pairs
WHERE param_name NOT IN ('', 'q')
GROUP BY ALL
