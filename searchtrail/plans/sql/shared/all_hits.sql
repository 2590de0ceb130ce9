-- Every hit of every session, without traffic rules.
SELECT fullvisitorid, visitid, date, unnest(hits) AS hit FROM web_sessions
