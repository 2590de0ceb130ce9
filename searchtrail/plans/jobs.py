"""Run the batch jobs against empty destinations and summarize what each one writes."""

from collections.abc import Iterator
from dataclasses import asdict, replace
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtrail.analytics import audits
from searchtrail.days import day_key
from searchtrail.functions.arrays import length
from searchtrail.functions.dates import report_day
from searchtrail.jobs import (
    custom_sql,
    deployments,
    late_data,
    refresh,
    requests,
    retention,
    sites,
)
from searchtrail.jobs.current_sessions import CurrentSessions
from searchtrail.jobs.erasure import SessionStore
from searchtrail.jobs.ingest import LINEAGE_COLUMNS, ExportLoader
from searchtrail.operators.report import MEASURE_COLUMNS, flatten_report, search_kpis
from searchtrail.operators.traffic import session_revenue
from searchtrail.plans import shop
from searchtrail.schemas import REPORT_SCHEMA, REPORT_FIELDS, VISIT_KEY
from searchtrail.sources.sessions import scan_day, shard_days
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import materialize, scratch_database, scratch_folder

# The shop's source and query names, and per-site overrides of the job configuration.
_EXPORTS = "web_*"
_REPORT = "sql/daily_report.sql"
_SOURCES = {_EXPORTS: "web_sessions", "intraday_*": "intraday_sessions"}
_QUERIES = {
    _REPORT: None,
    "sql/networks.sql": str(custom_sql.TEMPLATES_DIR / "network_traffic.sql"),
}
_OVERRIDES = {
    "mobile": {"table_id": "intraday_*"},
    "desktop": {"query_path": "sql/networks.sql", "dest_table_id": "networks_{}"},
    "staging": {"query_path": "sql/missing.sql"},
}


def report_rows(reports: DataFrame) -> DataFrame:
    """Flatten stored report rows, including the term count of each."""
    return flatten_report(reports).select(
        "report_day", "date", "terms", "user_revenue", *MEASURE_COLUMNS
    )


def _create_daily_df(
    spark: SparkSession, name: str, values: dict, kind: str = "int64"
) -> DataFrame:
    days = pa.array(values, pa.string())
    column = pa.array(values.values(), kind)
    return spark.createDataFrame(pa.table({"report_day": days, name: column}))


def _aggregate_totals(reports: DataFrame, *keys: str) -> DataFrame:
    return reports.groupBy(*keys).agg(
        F.count("results").alias("report_rows"),
        F.count("results.search_flg").alias("searchers"),
        F.sum(length("results.search_data")).alias("term_rows"),
        F.sum("user_revenue").alias("user_revenue"),
        F.sum("results.net_search_rvn").alias("net_search_rvn"),
    )


def _aggregate_daily_totals(table: DayTable) -> DataFrame:
    """Aggregate totals per stored day, adding placeholder rows so empty days are included."""
    days = pa.array(table.days(), pa.string())
    placeholders = table.spark.createDataFrame(pa.table({"report_day": days}))
    return _aggregate_totals(
        table.read().unionByName(placeholders, allowMissingColumns=True), "report_day"
    )


def _store_all_days(spark: SparkSession, folder: str) -> DayTable:
    sessions = shop.sessions(spark, folder, REPORT_FIELDS)
    return refresh.store_days(
        sessions, shop.report_config(spark, folder), shard_days(sessions)
    )


def _expire_and_compare(table: DayTable, *, exact: bool) -> DataFrame:
    before = materialize(
        _aggregate_daily_totals(table).select("report_day", "report_rows")
    )
    retention.expire_days(
        table, shop.today(table.spark), shop.total_days(table.spark), exact=exact
    )
    after = _aggregate_daily_totals(table).select(
        "report_day", F.col("report_rows").alias("left")
    )
    return before.join(after, "report_day", "left").select(
        "report_day",
        F.col("left").isNotNull().alias("kept"),
        F.col("report_rows").alias("rows_before"),
        F.zeroifnull("left").alias("rows_after"),
    )


def write_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write yesterday's nested report to its daily partition and read it back."""
    table = DayTable(spark, shop.scratch_table(spark, "search_reports"), REPORT_SCHEMA)
    sessions = scan_day(
        shop.load_eligible_sessions(spark, folder, REPORT_FIELDS), shop.yesterday(spark)
    )
    table.write_day(search_kpis(sessions), shop.yesterday(spark), replace=False)
    return table.read()


def refresh_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run yesterday's and today's jobs with one-day retention and return the remaining rows."""
    config = replace(shop.report_config(spark, folder), total_days=1)
    refresh.refresh_day(spark, config, shop.today(spark) - timedelta(days=1))
    return report_rows(refresh.refresh_day(spark, config, shop.today(spark)).read())


def backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the last four weeks and return daily totals."""
    config = shop.report_config(spark, folder)
    refresh.backfill_days(
        spark, config, day_key(shop.today(spark), -28), shop.yesterday(spark)
    )
    return _aggregate_daily_totals(refresh.report_table(spark, config))


def catch_up_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run catch-up on two days, skip three, run it again today and return daily totals."""
    config = shop.report_config(spark, folder)
    location = scratch_folder(spark)
    for days_ago in (5, 4, 0):
        # Simulate a new process: each run starts from a catalog database with no registered tables.
        config = replace(
            config, destination=f"{scratch_database(spark, location)}.search_reports"
        )
        refresh.catch_up(spark, config, shop.today(spark) - timedelta(days=days_ago))
    table = refresh.report_table(spark, config)
    return (
        _aggregate_daily_totals(table)
        .join(
            _create_daily_df(spark, "built_on", table.built_on(), "date32"),
            "report_day",
        )
        .select(
            "report_day", "built_on", "report_rows", "user_revenue", "net_search_rvn"
        )
    )


def rerun_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily totals before and after reprocessing days with late-arriving sessions."""
    config = shop.report_config(spark, folder)
    sessions = refresh.source_sessions(spark, config)

    def summarize_stage(table: DayTable, stage: str) -> DataFrame:
        totals = _aggregate_daily_totals(table).select(
            "report_day", "report_rows", "user_revenue"
        )
        return totals.toDF("report_day", f"rows_{stage}", f"revenue_{stage}")

    table = refresh.store_days(
        sessions.filter(~late_data.is_late()), config, shard_days(sessions)
    )
    before = materialize(summarize_stage(table, "before"))
    late_counts = _create_daily_df(
        spark, "late", late_data.rerun_late_days(spark, config)
    )
    comparison = before.join(summarize_stage(table, "after"), "report_day").join(
        late_counts, "report_day", "left"
    )
    return comparison.select(
        "report_day",
        F.zeroifnull("late").alias("late_rows"),
        F.col("late").isNotNull().alias("rerun"),
        *["rows_before", "rows_after", "revenue_before", "revenue_after"],
    )


def replay_refresh_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay queued requests and return each remaining day with the last request that wrote it."""
    config = shop.report_config(spark, folder)
    queued_requests = shop.table(spark, folder, "refresh_requests")
    last_request_by_day = requests.replay_refresh_requests(queued_requests, config)
    return (
        _aggregate_daily_totals(refresh.report_table(spark, config))
        .join(
            _create_daily_df(spark, "request_id", last_request_by_day),
            "report_day",
            "left",
        )
        .select(
            "report_day", "request_id", "report_rows", "user_revenue", "net_search_rvn"
        )
    )


def _load_sites(
    site_configs: DataFrame, folder: str, database: str
) -> Iterator[deployments.Site]:
    sources = {name: shop.table_path(folder, table) for name, table in _SOURCES.items()}
    day = shop.yesterday(site_configs.sparkSession)
    return deployments.load_sites(site_configs, database, sources, _QUERIES, day)


def refresh_all_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Write each site's search reports within retention and return totals per site and day."""
    is_shared = F.count("*").over(Window.partitionBy(deployments.destination())) > 1
    site_table_id = F.concat_ws(
        "_", F.when(is_shared, F.col("config_name")), "dest_table_id"
    )
    site_configs = shop.table(spark, folder, "report_configs").withColumns(
        {
            "table_id": F.lit(_EXPORTS),
            "query_path": F.lit(_REPORT),
            "dest_table_id": site_table_id,
        }
    )
    loaded_sites = _load_sites(site_configs, folder, scratch_database(spark))
    site_reports = [
        table.read().withColumn("config_name", F.lit(name))
        for name, table in sites.refresh_sites(
            spark, loaded_sites, shop.today(spark)
        ).items()
    ]
    schema_ddl = f"{REPORT_SCHEMA.toDDL()}, report_day string, config_name string"
    reports = (
        reduce(DataFrame.union, site_reports)
        if site_reports
        else spark.createDataFrame([], schema_ddl)
    )
    return _aggregate_totals(reports, "config_name", "report_day").drop("term_rows")


def refresh_site_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run and summarize each site's daily job using its own source, query and destination."""
    site_configs = shop.table(spark, folder, "report_configs")
    database = scratch_database(spark)
    for name, overrides in _OVERRIDES.items():
        is_site = F.col("config_name") == name
        site_configs = site_configs.withColumns(
            {
                key: F.when(is_site, value).otherwise(F.col(key))
                for key, value in overrides.items()
            }
        )
    tables = sites.run_daily_jobs(
        spark, _load_sites(site_configs, folder, database), shop.today(spark)
    )

    def summarize_site(name: str) -> DataFrame:
        output_df = tables[name].read()
        revenue_column = "revenue" if "revenue" in output_df.columns else "user_revenue"
        return output_df.agg(F.lit(name), F.count("*"), F.sum(revenue_column))

    empty_df = spark.createDataFrame(
        [], "config_name string, row_count bigint, revenue double"
    )
    site_totals = reduce(
        DataFrame.union, map(summarize_site, tables), empty_df.limit(0)
    )
    return site_configs.join(site_totals, "config_name", "left").select(
        "config_name",
        deployments.destination(shop.yesterday(spark)).alias("destination"),
        F.col("row_count").isNotNull().alias("stored"),
        "row_count",
        "revenue",
    )


def custom_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-term effect of crediting every clicked product, using a SQL template."""
    template = custom_sql.TEMPLATES_DIR / "any_clicked_product.sql"
    sessions = shop.sessions(spark, folder, REPORT_FIELDS)
    result = custom_sql.run_template(sessions, template, asdict(shop.traffic(spark)))
    destination = shop.scratch_table(spark, "any_clicked_product")
    table = custom_sql.store_result(result, destination, shop.yesterday(spark))
    return table.read().drop("report_day")


def erase_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Write all sessions and reports, erase scrapers and compare daily counts before and after."""
    store = SessionStore(spark, shop.scratch_table(spark, "sessions"))
    store.load(shop.sessions(spark, folder))
    config = shop.report_config(spark, folder)
    sessions = store.table.read()
    reports = refresh.store_days(sessions, config, shard_days(sessions))

    def count_by_day(stage: str) -> DataFrame:
        shard_counts = (
            store.table.read()
            .groupBy("table_suffix")
            .agg(F.count("*").alias("sessions"))
        )
        report_counts = (
            reports.read()
            .groupBy("report_day")
            .agg(
                F.count("*").alias("rows"),
                F.sum(length("results.search_data")).alias("terms"),
            )
        )
        session_counts = shard_counts.select(
            report_day("table_suffix").alias("report_day"), "sessions"
        )
        return session_counts.unionByName(
            report_counts, allowMissingColumns=True
        ).withColumn("stage", F.lit(stage))

    before = materialize(count_by_day("before"))
    robots = audits.robot_visitor_days(
        shop.load_eligible_sessions(spark, folder, {"eventCategory", "isClick"})
    )
    store.erase(robots.filter(F.col("reason") == "scraper"), config, shop.today(spark))
    aggregations = [
        F.zeroifnull(F.sum(F.when(F.col("stage") == stage, F.col(metric)))).alias(
            f"{metric}_{stage}"
        )
        for metric in ("sessions", "rows", "terms")
        for stage in ("before", "after")
    ]
    return before.union(count_by_day("after")).groupBy("report_day").agg(*aggregations)


def materialize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write yesterday's traffic per network provider, using a SQL template."""
    template = custom_sql.TEMPLATES_DIR / "network_traffic.sql"
    destination = shop.scratch_table(spark, "network_traffic")
    rules = asdict(shop.traffic(spark))
    day = shop.yesterday(spark)
    sessions = shop.sessions(spark, folder)
    table = custom_sql.materialize_query(sessions, template, rules, destination, day)
    return table.read().select(
        "report_day", "network", "sessions", "visitors", "revenue"
    )


def expire_days(spark: SparkSession, folder: str) -> DataFrame:
    """Write all days, drop only the one expiring today and compare row counts before and after."""
    return _expire_and_compare(_store_all_days(spark, folder), exact=True)


def sweep_expired_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all days, drop every day past retention and compare row counts before and after."""
    return _expire_and_compare(_store_all_days(spark, folder), exact=False)


def ingest_session_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON exports and return the load status of each line."""
    loader = ExportLoader(spark, shop.scratch_table(spark, "sessions"))
    loader.load(shop.table(spark, folder, "session_export_lines"))
    loaded = session_revenue(loader.sessions.read()).select(
        *LINEAGE_COLUMNS,
        F.lit("loaded").alias("status"),
        *VISIT_KEY,
        length("hits").alias("hit_count"),
        length(F.flatten(F.array_compact("hits.product"))).alias("product_lines"),
        "revenue",
    )
    return loaded.unionByName(
        loader.quarantine.read().drop("json_text"), allowMissingColumns=True
    )


def upsert_intraday_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert intraday snapshots, then the daily export, and return the current session versions."""
    current_sessions = CurrentSessions(
        spark, shop.scratch_table(spark, "current_sessions")
    )
    current_sessions.merge(shop.table(spark, folder, "intraday_sessions"), "intraday")
    current_sessions.merge(shop.sessions(spark, folder), "daily")
    return session_revenue(current_sessions.sessions.read()).select(
        *VISIT_KEY, "source", "landed_at", length("hits").alias("hit_count"), "revenue"
    )
