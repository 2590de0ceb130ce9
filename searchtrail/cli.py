"""Run the jobs and the named queries from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from searchtrail.config import ReportConfig
from searchtrail.days import current_day, day_key, parse_day
from searchtrail.jobs import late_data, refresh, requests, retention
from searchtrail.jobs.current_sessions import CurrentSessions
from searchtrail.jobs.deployments import load_sites
from searchtrail.jobs.erasure import SessionStore
from searchtrail.jobs.ingest import ExportLoader
from searchtrail.jobs.sites import refresh_sites, run_daily_jobs
from searchtrail.plans.catalog import named_queries
from searchtrail.schemas import REPORT_FIELDS
from searchtrail.session import session_builder
from searchtrail.sources.exports import read_export_files
from searchtrail.sources.sessions import scan_sessions
from searchtrail.sources.streams import hit_stream, session_stream
from searchtrail.streaming.reports import IncrementalReports, TermTotals
from searchtrail.streaming.searches import SearchClicks, SearchWindows
from searchtrail.streaming.sessions import (
    ActivitySessions,
    AssembledSessions,
    RawHitIngestion,
    LiveTermKpis,
)

FEED_JOBS = {
    "hits": RawHitIngestion,
    "sessions": AssembledSessions,
    "activity": ActivitySessions,
    "windows": SearchWindows,
    "clicks": SearchClicks,
}


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _refresh(args: Namespace) -> None:
    """Write one day's report and drop the expired partition."""
    refresh.refresh_day(
        _spark(), args.config, args.today, args.date and day_key(args.date)
    )


def _backfill(args: Namespace) -> None:
    """Backfill missing reports for a date range."""
    start_day = day_key(args.first)
    end_day = day_key(args.last)
    built_days = refresh.backfill_days(
        _spark(),
        args.config,
        start_day,
        end_day,
        days_per_step=args.days_per_step,
        rebuild=args.rebuild,
    )
    print("built:", *built_days)


def _catch_up(args: Namespace) -> None:
    """Backfill missing days in the retention period and drop older partitions."""
    print("built:", *refresh.catch_up(_spark(), args.config, args.today))


def _rerun_late(args: Namespace) -> None:
    """Rebuild the stored days that have late-arriving sessions."""
    print(
        "rebuilt:", *late_data.rerun_late_days(_spark(), args.config, args.landed_after)
    )


def _expire(args: Namespace) -> None:
    """Drop all partitions older than the retention period."""
    table = refresh.report_table(_spark(), args.config)
    today = args.today or current_day()
    print("dropped:", *retention.expire_days(table, today, args.config.total_days))


def _replay(args: Namespace) -> None:
    """Replay a table of queued refresh requests."""
    queued_requests = _spark().read.parquet(args.requests)
    print(
        "stored:",
        *sorted(requests.replay_refresh_requests(queued_requests, args.config)),
    )


def _watch(args: Namespace) -> None:
    """Incrementally update the retained reports as session files land."""
    stream = session_stream(
        _spark(), args.config.source, args.files_per_batch, REPORT_FIELDS
    )
    job = IncrementalReports(_spark(), args.config, args.today)
    job.start(stream, args.checkpoint, args.every).awaitTermination()


def _sites(args: Namespace) -> None:
    """Run the job for every site in a deployments table."""
    queries = {name: file or None for name, file in args.query}
    deployments = _spark().read.parquet(args.deployments)
    sites = load_sites(deployments, args.database, dict(args.source), queries)
    run = refresh_sites if args.all_days else run_daily_jobs
    for name, table in run(_spark(), sites, args.today or current_day()).items():
        print(f"{name}: {table.name}")


def _store(args: Namespace) -> None:
    """Store a deployment's sessions by shard, in a table that supports visitor erasure."""
    SessionStore(_spark(), args.table).load(scan_sessions(_spark(), args.config.source))


def _erase(args: Namespace) -> None:
    """Erase visitors from stored sessions, and restate the reports."""
    visitors = _spark().read.parquet(args.visitors)
    store = SessionStore(_spark(), args.table)
    print("restated:", *store.erase(visitors, args.config, args.today))


def _ingest(args: Namespace) -> None:
    """Load JSON session exports into a table."""
    spark, path = _spark(), args.exports
    lines = (
        spark.read.parquet(path) if args.numbered else read_export_files(spark, path)
    )
    ExportLoader(spark, args.table).load(lines)


def _merge(args: Namespace) -> None:
    """Merge intraday or daily sessions into a table of current sessions."""
    CurrentSessions(_spark(), args.table).merge(
        _spark().read.parquet(args.sessions), args.kind
    )


def _feed(args: Namespace) -> None:
    """Incrementally update a table from the live hit stream."""
    stream = hit_stream(_spark(), args.folder, args.files_per_batch)
    job = FEED_JOBS[args.job](_spark(), args.table, log_days=args.log_days)
    job.start(stream, args.checkpoint, args.every).awaitTermination()


def _totals(args: Namespace) -> None:
    """Maintain running totals per search term as session files land."""
    stream = session_stream(
        _spark(), args.config.source, args.files_per_batch, REPORT_FIELDS
    )
    job = TermTotals(_spark(), args.table, args.config.traffic, args.config.tracking)
    job.start(stream, args.checkpoint, args.every).awaitTermination()


def _live(args: Namespace) -> None:
    """Incrementally update the report's term KPIs from the live hit stream."""
    stream = hit_stream(_spark(), args.folder, args.files_per_batch)
    config = args.config
    job = LiveTermKpis(
        _spark(), args.table, config.traffic, config.tracking, args.log_days
    )
    job.start(stream, args.checkpoint, args.every).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a named query on a folder of tables; show its first rows or write all as Parquet."""
    spark = _spark().newSession()
    conf_key = "spark.searchtrail.today"
    if args.today or not spark.conf.get(conf_key, None):
        spark.conf.set(conf_key, day_key(args.today or current_day()))
    result = named_queries()[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30} {query.__doc__}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


_KEY_VALUE_OPTIONS = {"type": _parse_key_value, "action": "append", "required": True}
_DAY_OPTIONS = {"type": parse_day, "metavar": "YYYYMMDD"}

_ARGUMENTS = {
    "config": {
        "type": ReportConfig.from_file,
        "help": "JSON file with the report's configuration",
    },
    "first": {"type": parse_day, "help": "first day, as yyyyMMdd"},
    "last": {"type": parse_day, "help": "last day, as yyyyMMdd"},
    "requests": {"help": "Parquet path of the queued requests"},
    "deployments": {"help": "Parquet path with one row per site"},
    "visitors": {"help": "Parquet path with the column fullvisitorid"},
    "database": {"help": "catalog database for the sites' tables"},
    "exports": {"help": "path of the newline-delimited JSON files"},
    "sessions": {"help": "Parquet path of the sessions"},
    "kind": {"choices": ["intraday", "daily"]},
    "job": {"choices": list(FEED_JOBS)},
    "name": {
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "see the command list",
    },
    "folder": {"help": "folder of the input files"},
    "table": {"help": "catalog table to keep"},
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "--today": {**_DAY_OPTIONS, "help": "default: the current day in UTC"},
    "--date": {**_DAY_OPTIONS, "help": "the day to report on; default: yesterday"},
    "--source": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "TABLE_ID=SOURCE",
        "help": "where a source's sessions are",
    },
    "--query": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "QUERY_PATH[=FILE]",
        "help": "a template; else the report",
    },
    "--all-days": {
        "action": "store_true",
        "help": "store every retained day, not only yesterday",
    },
    "--log-days": {"type": int, "help": "forget and ignore older hits; default: none"},
    "--days-per-step": {"type": int, "default": refresh.DAYS_PER_STEP},
    "--rebuild": {"action": "store_true", "help": "also replace days that are stored"},
    "--landed-after": {
        "type": datetime.fromisoformat,
        "help": "time of the last rerun, in UTC",
    },
    "--numbered": {
        "action": "store_true",
        "help": "read Parquet rows of numbered lines instead",
    },
    "--every": {
        "help": "trigger interval such as '5 minutes'; default: catch up and stop"
    },
    "--files-per-batch": {"type": int},
    "--output": {"help": "a path that does not exist yet"},
}

_COMMANDS: dict[str, tuple[Callable[[Namespace], None], str]] = {
    "refresh": (_refresh, "config --today --date"),
    "backfill": (_backfill, "config first last --days-per-step --rebuild"),
    "catch-up": (_catch_up, "config --today"),
    "rerun-late": (_rerun_late, "config --landed-after"),
    "sweep": (_expire, "config --today"),
    "replay": (_replay, "config requests"),
    "watch": (_watch, "config checkpoint --today --every --files-per-batch"),
    "sites": (_sites, "deployments database --source --query --today --all-days"),
    "store": (_store, "config table"),
    "erase": (_erase, "config table visitors --today"),
    "ingest": (_ingest, "exports table --numbered"),
    "merge": (_merge, "kind sessions table"),
    "feed": (_feed, "job folder table checkpoint --every --files-per-batch --log-days"),
    "totals": (_totals, "config table checkpoint --every --files-per-batch"),
    "live": (
        _live,
        "config folder table checkpoint --every --files-per-batch --log-days",
    ),
    "query": (_query, "name folder --today --output"),
    "list": (_list, ""),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    parser = argparse.ArgumentParser(prog="searchtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, signature) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in signature.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("searchtrail").setLevel(logging.INFO)
    args.run(args)
