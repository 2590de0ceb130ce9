-- The hits of every search, marked as results page, click or exit.
-- uses: hit_rows, segments
SELECT
  *,
  CASE WHEN on_results AND has_click THEN products[1].productSku END AS sku_clicked,
  CASE WHEN on_results AND hit_number = last_hit THEN 1::BIGINT END AS bounce
FROM (
  SELECT h.*, s.phrase, s.search, list_bool_and([
    contains(page_path, word) OR contains(
      lower(page_path),
      -- The 30 accented letters that are folded, and their plain forms.
      translate(lower(word), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'))
    FOR word IN string_split(s.phrase, ' ')]) AS on_results
  FROM hit_rows AS h
  JOIN segments AS s USING (sid, segment)
  WHERE s.phrase IS NOT NULL
)
