-- The exact overlap of every two documents that share a shingle, and the closure of their links.
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
  )
  JOIN sizes AS a ON a.doc_id = one
  JOIN sizes AS b ON b.doc_id = other
  WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reachable AS (
  SELECT doc_id, doc_id AS reached FROM sizes
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
