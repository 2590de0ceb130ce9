-- The number of sessions per non-empty term.
-- uses: records
SELECT search, count(*) AS sessions FROM records WHERE search <> '' GROUP BY search
