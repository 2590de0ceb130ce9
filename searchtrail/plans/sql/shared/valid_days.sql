-- The session dates that name a real day.
SELECT DISTINCT date, try_strptime(date, '%Y%m%d')::DATE AS day
FROM web_sessions
WHERE regexp_full_match(date, '[0-9]{8}') AND date >= '0001' AND day IS NOT NULL
