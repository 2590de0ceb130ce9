-- uses: segments
WITH spelled AS (
  SELECT *, count(*) OVER (PARTITION BY date, search, phrase) AS uses FROM segments WHERE search <> ''
),
terms AS (
  SELECT date, search, count(DISTINCT sid) AS sessions,
    first(phrase ORDER BY uses DESC, phrase) AS top_phrase
  FROM spelled
  GROUP BY ALL
)
SELECT date, search, row_number() OVER (PARTITION BY date ORDER BY sessions DESC, search) AS term_rank,
  sessions, sessions / sum(sessions) OVER (PARTITION BY date) AS session_share, top_phrase
FROM terms
QUALIFY term_rank <= 20
