"""Process a queue of refresh requests: daily runs, reruns, backfills and invalid requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.functions.dates import to_day, to_day_key
from searchtrail.jobs.refresh import source_sessions, store_days
from searchtrail.sources.tables import Table

# The `job_name` that identifies the daily report job in a request.
JOB_NAME = "update_dashboard_tables"

REQUEST_COLUMNS = (
    "request_id bigint, job_name string, requested_at timestamp_ntz, date string"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid requests."""
    is_bad_date = F.col("date").isNotNull() & to_day("date").isNull()
    is_unknown_job = ~F.col("job_name").eqNullSafe(JOB_NAME)
    return requests.withColumn(
        "reason", F.when(is_unknown_job, "unknown_job").when(is_bad_date, "bad_date")
    )


def get_latest_actions(valid_requests: DataFrame, retention_days: int) -> DataFrame:
    """Return the `request_id` and `drops` flag of the latest action for each `report_day`.

    Each request first writes its `date` (default: the day before `requested_at`), then drops the
    day that expired on the day it was submitted.
    """
    request_date = F.to_date("requested_at")
    target_day = F.coalesce("date", to_day_key(F.date_sub(request_date, 1)))
    expired_day = to_day_key(F.date_sub(request_date, 1 + retention_days))
    actions = F.array(
        F.struct(target_day.alias("report_day"), F.lit(False).alias("drops")),
        F.struct(expired_day.alias("report_day"), F.lit(True).alias("drops")),
    )
    return (
        valid_requests.select("requested_at", "request_id", F.inline(actions))
        .groupBy("report_day")
        .agg(F.max(F.struct("requested_at", "request_id", "drops")).alias("last"))
        .select("report_day", "last.request_id", "last.drops")
    )


def rejected_requests(spark: SparkSession, config: ReportConfig) -> Table:
    """Return the destination's dead-letter table of rejected requests and their reasons."""
    return Table(
        spark, f"{config.destination}_rejected", f"{REQUEST_COLUMNS}, reason string"
    )


def replay_refresh_requests(
    requests: DataFrame, config: ReportConfig
) -> dict[str, int]:
    """Apply requests to the destination as if they ran in order, building each day only once.

    Only the latest action per day is applied, so reports that a later request would overwrite or
    drop are never built. Returns a mapping from each written day to its latest request id.
    """
    spark = requests.sparkSession
    validated = validate_requests(requests)
    is_valid = F.col("reason").isNull()
    rejected_requests(spark, config).append_new(
        validated.filter(~is_valid), ["request_id"]
    )

    latest_actions = get_latest_actions(
        validated.filter(is_valid), config.total_days
    ).collect()
    request_id_by_day = {
        row.report_day: row.request_id for row in latest_actions if not row.drops
    }
    table = store_days(
        source_sessions(spark, config), config, sorted(request_id_by_day)
    )
    table.drop_days([row.report_day for row in latest_actions if row.drops])
    return request_id_by_day
