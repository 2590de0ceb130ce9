-- The eligible sessions in yesterday's shards.
-- uses: eligible AS all_eligible, shards
SELECT all_eligible.* FROM all_eligible JOIN shards USING (table_suffix) WHERE shard_day = '20240303'
