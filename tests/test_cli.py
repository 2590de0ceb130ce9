"""Test the CLI, both in the shared test Spark session and in subprocesses."""

import json
import os
import subprocess
import sys
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from searchtrail.cli import main
from searchtrail.config import ReportConfig
from searchtrail.days import current_day, day_key
from searchtrail.jobs.requests import JOB_NAME, REQUEST_COLUMNS
from searchtrail.schemas import FEED_HIT_SCHEMA
from searchtrail.streaming.sessions import LiveTermKpis
from searchtrail.workspace import scratch_database
from tests.builders import RULES, feed_hit, search, search_session, write_file
from tests.compare import assert_rows


@pytest.fixture
def config_file(database, tmp_path):
    sessions = [
        search_session("Red Shoe", date=day)
        for day in ("20240301", "20240302", "20240303")
    ]
    source = tmp_path / "web_sessions.parquet"
    write_file(source / "1.parquet", sessions)
    config = ReportConfig(str(source), f"{database}.reports", RULES, total_days=1)
    (tmp_path / "site.json").write_text(json.dumps(asdict(config)))
    return str(tmp_path / "site.json")


def test_backfill_refresh_and_sweep(spark, database, config_file, capsys):
    main(["backfill", config_file, "20240301", "20240302"])
    main(["refresh", config_file, "--today", "20240304"])
    main(["sweep", config_file, "--today", "20240304"])
    assert capsys.readouterr().out == "built: 20240301 20240302\ndropped: 20240301\n"
    assert_rows(
        spark.table(f"{database}.reports").select("report_day"), [("20240303",)]
    )


def test_invalid_date_exits_with_usage_error(config_file, capsys):
    with pytest.raises(SystemExit):
        main(["refresh", config_file, "--date", "2024-03-01"])
    assert "2024-03-01" in capsys.readouterr().err


def test_named_query_writes_parquet(spark, config_file, tmp_path):
    main(
        ["query", "normalize_terms", str(tmp_path), "--output", str(tmp_path / "terms")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "terms")), [("Red Shoe", "red-shoe", 3)]
    )


def test_named_query_uses_current_date_unless_overridden(spark, tmp_path):
    sessions = [
        search_session("red", date=day)
        for day in ("20240303", day_key(current_day(), -1))
    ]
    write_file(tmp_path / "web_sessions.parquet", sessions)
    for output, options, expected_index in (
        ("then", ["--today=20240304"], 0),
        ("now", [], 1),
    ):
        main(
            [
                "query",
                "scan_day",
                str(tmp_path),
                "--output",
                f"{tmp_path}/{output}",
                *options,
            ]
        )
        assert (
            spark.read.parquet(f"{tmp_path}/{output}").first().date
            == sessions[expected_index]["date"]
        )


def test_restarted_application_resumes_from_persisted_state(
    spark, config_file, tmp_path
):
    def run_application(today):
        live_command = [
            "live",
            config_file,
            f"{tmp_path}/feed",
            "shop.live",
            f"{tmp_path}/progress",
        ]
        commands = [["refresh", config_file, "--today", today], live_command]
        code = f"from searchtrail.cli import main; list(map(main, {commands}))"
        submit_args = (
            "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
        )
        env_vars = {
            "PYTHONPATH": str(Path(__file__).parents[1]),
            "PYSPARK_SUBMIT_ARGS": submit_args,
        }
        args = [sys.executable, "-c", code]
        subprocess.run(
            args, cwd=tmp_path, env=os.environ | env_vars, check=True, timeout=600
        )

    config = json.loads(Path(config_file).read_text()) | {"destination": "shop.reports"}
    Path(config_file).write_text(json.dumps(config | {"total_days": 2}))
    hits = [feed_hit(n, 0, search("red"), visit=n) for n in range(3)]
    write_file(tmp_path / "feed" / "1.parquet", hits[:2], FEED_HIT_SCHEMA)
    run_application("20240302")
    reports_dir = tmp_path / "spark-warehouse" / "shop.db" / "reports.data"
    assert [partition.name for partition in reports_dir.glob("report_day=*")] == [
        "report_day=20240301"
    ]

    write_file(tmp_path / "feed" / "2.parquet", hits[1:], FEED_HIT_SCHEMA)
    run_application("20240304")
    assert [partition.name for partition in reports_dir.glob("report_day=*")] == [
        "report_day=20240303"
    ]
    live_kpis = LiveTermKpis(
        spark, f"{scratch_database(spark, str(reports_dir.parent))}.live", RULES
    )
    assert_rows(live_kpis.result().select("search", "sessions"), [("red", 3)])


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("watch {config} {progress} --today 20240304", "reports", 1),
        ("totals {config} {database}.totals {progress}", "totals", 1),
        ("feed hits {feed} {database}.hits {progress}", "hits", 1),
        ("live {config} {feed} {database}.live {progress}", "live", 1),
        ("merge daily {folder}/web_sessions.parquet {database}.current", "current", 3),
        ("ingest {folder}/lines {database}.loaded --numbered", "loaded_quarantine", 1),
        ("ingest {config} {database}.loaded", "loaded_quarantine", 1),
        ("replay {config} {folder}/requests", "reports", 1),
        ("catch-up {config} --today 20240304", "reports", 1),
        ("store {config} {database}.stored", "stored", 3),
        ("erase {config} {database}.stored {folder}/web_sessions.parquet", "stored", 0),
        ("rerun-late {config} --landed-after 2024-03-01T07:00", "reports", 0),
    ],
)
def test_command_writes_expected_row_count(
    spark, database, config_file, tmp_path, command, table, rows
):
    write_file(
        tmp_path / "feed" / "1.parquet",
        [feed_hit(1, 0, search("red"))] * 2,
        FEED_HIT_SCHEMA,
    )
    lines_schema = StructType.fromDDL(
        "file_name string, line_no bigint, json_text string"
    )
    write_file(tmp_path / "lines", [("a", 1, "{}")], lines_schema)
    request = (1, JOB_NAME, datetime(2024, 3, 4), None)
    write_file(tmp_path / "requests", [request], StructType.fromDDL(REQUEST_COLUMNS))

    paths = {
        "folder": tmp_path,
        "feed": tmp_path / "feed",
        "progress": tmp_path / "progress",
    }
    main(
        [
            arg.format(config=config_file, database=database, **paths)
            for arg in command.split()
        ]
    )
    assert spark.table(f"{database}.{table}").count() == rows


def test_sites_command_creates_one_table_per_site(
    spark, data_dir, database, config_file, tmp_path
):
    deployments_path = str(data_dir / "sf0.001" / "report_configs.parquet")
    mapping_args = [
        f"--source=web_*={tmp_path}/web_sessions.parquet",
        "--query=sql/daily_report.sql",
    ]
    main(["sites", deployments_path, database, *mapping_args, "--today=20240304"])
    tables = [
        table for table in spark.catalog.listTables(database) if not table.isTemporary
    ]
    assert len(tables) == spark.read.parquet(deployments_path).count()
