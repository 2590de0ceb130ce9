"""Structured Streaming jobs that update tables as session files and hits arrive.

No job uses a watermark, because late data must not be dropped. Job state is stored in tables
partitioned by day, and a micro-batch reads only the state it affects. Each batch writes to its own
partitions, so replaying a batch after a restart is idempotent.
"""
