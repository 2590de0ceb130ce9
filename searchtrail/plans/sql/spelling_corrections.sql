-- uses: term_demand
SELECT t.search, t.sessions, c.search AS correction, c.sessions AS correction_sessions
FROM term_demand AS t
JOIN term_demand AS c ON c.sessions >= 5 * t.sessions AND abs(length(t.search) - length(c.search)) <= 1
WHERE damerau_levenshtein(t.search, c.search) = 1
QUALIFY row_number() OVER (PARTITION BY t.search ORDER BY c.sessions DESC, c.search) = 1
