-- Every document's BM25 score for every query. Of full case folding, only ß is spelled out.
WITH postings AS (
  SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length
  FROM (
    SELECT doc_id,
      unnest(regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+')) AS term
    FROM documents
  )
  GROUP BY doc_id, term
),
weighted AS (
  SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
    tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length * n / sum(tf) OVER ())) AS saturated,
    greatest(round(ln(1 + (n - df + 0.5) / (df + 0.5)) * saturated * 2 ** 20), 1) AS units
  FROM postings, (SELECT count(*)::DOUBLE AS n FROM documents)
)
SELECT q.doc_id AS query_id,
  row_number() OVER (PARTITION BY q.doc_id ORDER BY sum(d.units) DESC, d.doc_id) AS rank,
  d.doc_id, sum(d.units) / 2 ** 20 AS score
FROM postings AS q JOIN weighted AS d USING (term)
WHERE q.doc_id % 20 = 0
GROUP BY q.doc_id, d.doc_id
QUALIFY rank <= 10
