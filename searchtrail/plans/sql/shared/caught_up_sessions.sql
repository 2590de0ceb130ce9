-- The eligible sessions that had landed when their day was built.
-- uses: eligible AS all_eligible, shards, caught_up_days
SELECT all_eligible.*
FROM all_eligible JOIN shards USING (table_suffix) JOIN caught_up_days USING (report_day)
WHERE landed_at <= built_on + INTERVAL 7 HOUR
