-- uses: term_demand
SELECT search, sessions, term_rank, so_far / overall AS cumulative_share,
  CASE WHEN 2 * (so_far - sessions) < overall THEN 'head'
       WHEN 5 * (so_far - sessions) < 4 * overall THEN 'torso'
       ELSE 'tail' END AS tier
FROM (
  SELECT *, row_number() OVER ranking AS term_rank, sum(sessions) OVER ranking AS so_far,
    sum(sessions) OVER () AS overall
  FROM term_demand
  WINDOW ranking AS (ORDER BY sessions DESC, search)
)
