"""Refresh reports for multiple sites in one call. A failed site does not stop the others.

Within each batch, sites that run the built-in report on the same source share a single scan.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.days import day_key, days_before, parse_day
from searchtrail.jobs.deployments import Site
from searchtrail.jobs.refresh import report_table, source_sessions, store_days
from searchtrail.jobs.retention import expire_days
from searchtrail.operators.report import build_report, summarize_sessions
from searchtrail.operators.traffic import is_eligible
from searchtrail.sources.sessions import scan_days, scan_sessions, shard_days
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import scratch_folder, run_concurrently

log = logging.getLogger(__name__)

# Each site adds a predicate to the shared scan, so sites are processed in batches.
SITES_PER_SCAN = 100

_SITE_ERRORS = (OSError, Py4JJavaError, PySparkException, ValueError)


def run_daily_jobs(
    spark: SparkSession, sites: Iterable[Site], today: date
) -> dict[str, DayTable]:
    """Run the equivalent of `refresh_day` for each site; return the tables of successful sites."""
    return _refresh(
        spark, sites, today, lambda _: [day_key(today, -1)], exact_expiry=True
    )


def refresh_sites(
    spark: SparkSession, sites: Iterable[Site], today: date
) -> dict[str, DayTable]:
    """Rebuild each site's retained days from its first source shard onward, and drop older days.

    Returns the tables of the sites that succeeded.
    """

    @cache
    def get_source_age_days(source: str) -> int:
        days = shard_days(scan_sessions(spark, source))
        return (today - parse_day(days[0])).days if days else 0

    def get_retained_days(config: ReportConfig) -> list[str]:
        return days_before(
            today, min(config.total_days, get_source_age_days(config.source))
        )

    return _refresh(spark, sites, today, get_retained_days, exact_expiry=False)


def site_reports(
    spark: SparkSession, sites: Mapping[ReportConfig, Sequence[str]]
) -> DataFrame:
    """Build reports for sites with the same source and tracking, each over its own date range.

    The `site` column is the site's index in the mapping. Each session is read and summarized once,
    even if it matches multiple sites.
    """
    base_config = next(iter(sites))
    sessions = scan_days(
        source_sessions(spark, base_config), set().union(*sites.values())
    )
    site_exprs = [
        F.when(
            F.col("report_day").between(days[0], days[-1])
            & is_eligible(config.traffic),
            site,
        )
        for site, (config, days) in enumerate(sites.items())
        if days
    ]
    # Use explode to drop unmatched sessions without evaluating every pattern a second time.
    matching_sites = F.array_compact(F.array(*site_exprs).cast("array<int>"))
    non_empty_matches = F.filter(
        F.array(matching_sites), lambda site_ids: F.size(site_ids) > 0
    )
    matched = sessions.withColumn("sites", F.explode(non_empty_matches))
    summaries = summarize_sessions(matched, base_config.tracking).withColumn(
        "site", F.explode("sites")
    )
    return build_report(summaries, by=["site", "report_day"])


def stage_reports(
    spark: SparkSession, sites: Mapping[ReportConfig, Sequence[str]]
) -> dict[ReportConfig, DataFrame]:
    """Stage `site_reports` as Parquet partitioned by site, so each site reads only its own rows."""
    reports = site_reports(spark, sites)
    staging_dir = scratch_folder(spark)
    reports.write.partitionBy("site").parquet(staging_dir)
    staged = spark.read.schema(reports.schema).parquet(staging_dir)
    return {
        config: staged.filter(F.col("site") == site)
        for site, config in enumerate(sites)
    }


def _refresh(
    spark: SparkSession,
    sites: Iterable[Site],
    today: date,
    days_of: Callable[[ReportConfig], Sequence[str]],
    *,
    exact_expiry: bool,
) -> dict[str, DayTable]:
    def run_job(
        job: tuple[str, ReportConfig, DataFrame | None],
    ) -> tuple[str, DayTable | None]:
        name, config, staged = job
        try:
            if staged is None:
                table = store_days(
                    source_sessions(spark, config), config, days_of(config), today
                )
            else:
                table = report_table(spark, config)
                table.replace_days(staged, days_of(config), today)
            expire_days(table, today, config.total_days, exact=exact_expiry)
        except _SITE_ERRORS as error:
            log.warning("site %s failed: %s", name, error)
            return name, None
        return name, table

    tables, pending_sites = {}, iter(sites)
    while batch := dict(islice(pending_sites, SITES_PER_SCAN)):
        staged = _stage_shared_scans(spark, batch.values(), days_of)
        jobs = [(name, config, staged.get(config)) for name, config in batch.items()]
        tables |= {
            name: table
            for name, table in run_concurrently(spark, run_job, jobs)
            if table
        }
    return tables


def _stage_shared_scans(
    spark: SparkSession,
    configs: Iterable[ReportConfig],
    days_of: Callable[[ReportConfig], Sequence[str]],
) -> dict[ReportConfig, DataFrame]:
    """Stage reports that can share a scan. If a scan fails, its sites fall back to separate runs."""
    configs_by_scan, staged = defaultdict(list), {}
    for config in configs:
        if not config.query_path:
            configs_by_scan[config.source, config.tracking].append(config)
    for (source, _), scan_configs in configs_by_scan.items():
        try:
            if len(scan_configs) > 1:
                staged |= stage_reports(
                    spark, {config: days_of(config) for config in scan_configs}
                )
        except _SITE_ERRORS as error:
            log.warning("the shared scan of %s failed: %s", source, error)
    return staged
