-- uses: flatten_hits
SELECT
  search_label AS label,
  -- The 30 accented letters that are folded, and their plain forms.
  translate(label, 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn') AS folded,
  count(*) AS searches
FROM flatten_hits
WHERE search_label IS NOT NULL
GROUP BY label
