-- The retained days, each with the first of the three runs that came after it.
SELECT strftime(day, '%Y%m%d') AS report_day, min(run) AS built_on
FROM (SELECT DATE '2024-02-26' + range::INT AS day FROM range(7))
JOIN (VALUES (DATE '2024-02-28'), (DATE '2024-02-29'), (DATE '2024-03-04')) AS runs(run) ON run > day
GROUP BY day
