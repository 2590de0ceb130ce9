"""Named queries: each composes sources, operators and jobs into one result.

A query is a function that takes a Spark session and a directory containing each input table as
`NAME.parquet`. Queries that write tables do so in a new database under `spark.checkpoint.dir`
and return what they read back, which makes them a dry run of the job on real data.
"""
