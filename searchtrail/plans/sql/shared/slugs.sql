-- The slug of every event label.
-- uses: all_hits
SELECT label, trim(regexp_replace(kept, '-+', '-', 'g'), '-') AS search
FROM (
  SELECT DISTINCT
    hit.eventInfo.eventLabel AS label,
    -- The 30 accented letters that are folded, and their plain forms.
    translate(lower(label), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn') AS folded,
    replace(regexp_replace(folded, '[ \t\n\f\r]', '-', 'g'), '&', '-e-') AS hyphenated,
    regexp_replace(hyphenated, '[^a-z0-9_-]', '', 'g') AS kept
  FROM all_hits
)
