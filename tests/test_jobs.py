"""Test batch job outputs, preservation of unaffected data, and failure recovery."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.days import day_range
from searchtrail.functions.purchases import parent_sku
from searchtrail.functions.text import slug, without_accents
from searchtrail.functions.urls import is_results_page
from searchtrail.jobs import refresh, sites
from searchtrail.jobs.current_sessions import CurrentSessions
from searchtrail.jobs.custom_sql import TEMPLATES_DIR, materialize_query, run_template
from searchtrail.jobs.deployments import load_sites, read_destination
from searchtrail.jobs.erasure import SessionStore
from searchtrail.jobs.ingest import ExportLoader
from searchtrail.jobs.late_data import rerun_late_days
from searchtrail.jobs.refresh import backfill_days, catch_up, refresh_day, report_table
from searchtrail.jobs.requests import (
    JOB_NAME,
    REQUEST_COLUMNS,
    rejected_requests,
    replay_refresh_requests,
)
from searchtrail.jobs.retention import expire_days
from searchtrail.jobs.sites import refresh_sites, run_daily_jobs
from searchtrail.operators.report import (
    MEASURE_COLUMNS,
    summarize_sessions,
    visitor_day_kpis,
)
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.sources.tables import Table
from tests.builders import RULES, purchase_hit, make_df, hit, session, write_file
from tests.compare import assert_rows
from tests.messy import LABELS, PATHS, SKUS, generate_messy_sessions

DAYS = ["20240301", "20240302", "20240303"]
TODAY = date(2024, 3, 4)
NETWORK_TRAFFIC = TEMPLATES_DIR / "network_traffic.sql"


@pytest.fixture
def config(database, tmp_path):
    """Return a config whose source has one session per day, with revenue equal to day of month."""
    sessions = [
        session(hit(), date=day, total=int(day[-1]), network="d'or") for day in DAYS
    ]
    write_file(tmp_path / "sessions" / "first.parquet", sessions)
    return ReportConfig(
        str(tmp_path / "sessions"), f"{database}.reports", RULES, total_days=1
    )


def read_revenue_by_day(table):
    return table.read().select("report_day", "user_revenue")


def list_partition_files(table, partition_value):
    return sorted(
        file for file in table.read().inputFiles() if f"={partition_value}/" in file
    )


def write_empty_partitions(table, *days):
    table.replace_days(table.read().limit(0), days)


def stop(*_):
    raise InterruptedError


def test_daily_refresh_writes_previous_day_and_drops_expired_partition(spark, config):
    refresh_day(spark, config, date(2024, 3, 3))
    refresh_day(spark, config, TODAY)
    assert_rows(
        read_revenue_by_day(refresh_day(spark, config, TODAY)), [("20240303", 3)]
    )


def test_retention_is_relative_to_today_and_requires_successful_write(spark, config):
    table = report_table(spark, config)
    write_empty_partitions(table, "20240302")
    with pytest.raises(AnalysisException):
        refresh_day(spark, replace(config, source=f"{config.source}/missing"), TODAY)
    for invalid_day in ("", "2024-03-01"):
        with pytest.raises(ValueError, match="not a day"):
            refresh_day(spark, config, TODAY, invalid_day)
    assert table.days() == ["20240302"]
    assert refresh_day(spark, config, TODAY, "20240301").days() == ["20240301"]


def test_backfill_resumes_after_interruption(spark, config, monkeypatch):
    original_store_days = refresh.store_days

    def interrupt_after_first_batch(sessions_df, config, days):
        if days != ["20240302"]:
            raise KeyboardInterrupt
        original_store_days(sessions_df, config, days)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "store_days", interrupt_after_first_batch)
        backfill_days(spark, config, "20240302", "20240304", days_per_step=1)
    table = report_table(spark, config)
    committed_files = list_partition_files(table, "20240302")

    assert backfill_days(spark, config, "20240302", "20240304") == [
        "20240303",
        "20240304",
    ]
    assert backfill_days(spark, config, "20240302", "20240304") == []
    assert (
        committed_files and list_partition_files(table, "20240302") == committed_files
    )
    assert_rows(read_revenue_by_day(table), [("20240302", 2), ("20240303", 3)])


def test_failed_backfill_preserves_completed_batches(spark, config, tmp_path):
    days = day_range("20240205", "20240303")
    for day in days:
        write_file(
            tmp_path / f"web_s_{day}" / "part.parquet", [session(hit(), date=day)]
        )
    # Simulate a read failure by corrupting the last shard.
    (tmp_path / "web_s_20240303" / "part.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="20240303"):
        backfill_days(
            spark, replace(config, source=f"{tmp_path}/web_*"), days[0], days[-1]
        )
    assert report_table(spark, config).days() == days[:21]


def test_incomplete_partitions_are_ignored_and_rebuilt(spark, config):
    config = replace(config, total_days=4)
    assert catch_up(spark, config, TODAY) == ["20240229", *DAYS]
    table = report_table(spark, config)
    # Simulate interruptions during a partition delete and just after a partition swap.
    deleted_file, swapped_file = (
        Path(urlparse(list_partition_files(table, day)[0]).path) for day in DAYS[1:]
    )
    deleted_file.unlink()
    swapped_file.with_name("_finished").unlink()
    assert table.days() == ["20240229", "20240301"]
    assert_rows(read_revenue_by_day(table), [("20240301", 1)])

    assert catch_up(spark, config, date(2024, 3, 5)) == [*DAYS[1:], "20240304"]
    assert [build_date.day for build_date in table.built_on().values()] == [4, 5, 5, 5]
    assert_rows(read_revenue_by_day(table), zip(DAYS, (1, 2, 3), strict=True))


def test_only_existing_partitions_with_late_sessions_are_rebuilt(
    spark, config, tmp_path
):
    backfill_days(spark, config, "20240302", "20240303")
    table = report_table(spark, config)
    unaffected_files = list_partition_files(table, "20240303")
    arrival_times = zip(DAYS, [(3, 8), (3, 7, 0, 1), (4, 7)], strict=True)
    new_sessions = [
        session(hit(), date=day, total=10, landed_at=datetime(2024, 3, *time_parts))
        for day, time_parts in arrival_times
    ]
    write_file(tmp_path / "sessions" / "second.parquet", new_sessions)

    assert rerun_late_days(spark, config, landed_after=datetime(2024, 3, 3, 9)) == {}
    just_before_arrival = datetime.fromisoformat("2024-03-03T09:00+02:00")
    assert rerun_late_days(spark, config, landed_after=just_before_arrival) == {
        "20240302": 1
    }
    assert rerun_late_days(spark, config) == {"20240302": 1}
    assert list_partition_files(table, "20240303") == unaffected_files
    assert_rows(read_revenue_by_day(table), [("20240302", 12), ("20240303", 3)])


def test_retention_sweep_drops_expired_partitions_after_missed_runs(spark, config):
    table = report_table(spark, config)
    write_empty_partitions(table, "20231224", *DAYS)
    assert expire_days(table, TODAY, 1, exact=True) == ["20240302"]
    assert expire_days(table, TODAY, 1) == ["20231224", "20240301"]
    assert expire_days(table, TODAY, 1) == []
    assert table.days() == ["20240303"]


def test_request_replay_matches_sequential_execution(spark, config):
    valid_requests = [
        (9, 2, None),
        (8, 3, None),
        (1, 4, None),
        (2, 4, None),
        (3, 4, "20240302"),
    ]
    valid_requests.append((4, 4, "20231224"))
    queue = [
        (n, JOB_NAME, datetime(2024, 3, day, 7), requested_day)
        for n, day, requested_day in valid_requests
    ]
    queue += [
        (5, "rebuild", datetime(2024, 3, 5), None),
        (6, JOB_NAME, datetime(2024, 3, 5), ""),
    ]
    for _ in range(2):
        request_id_by_day = replay_refresh_requests(
            make_df(spark, queue, REQUEST_COLUMNS), config
        )
    assert request_id_by_day == {"20240303": 2, "20231224": 4}
    rejected_df = rejected_requests(spark, config).read().select("request_id", "reason")
    assert_rows(rejected_df, [(5, "unknown_job"), (6, "bad_date")])

    sequential_config = replace(config, destination=f"{config.destination}_stepwise")
    for _, day, requested_day in valid_requests:
        expected = refresh_day(
            spark, sequential_config, date(2024, 3, day), requested_day
        )
    assert report_table(spark, config).days() == expected.days()
    assert_rows(report_table(spark, config).read(), expected.read())


def test_invalid_site_config_does_not_block_other_sites(
    spark, config, database, monkeypatch
):
    monkeypatch.setattr(sites, "SITES_PER_SCAN", 3)
    rows = [
        ("main", "shop", "office", 2),
        ("MAIN", "", "office", 1),
        ("quoted", "shop", "d'or", 2),
        ("broken", "shop(", "office", 2),
        ("keeps all", "shop", "office", 10**12),
        ("keeps nothing", "shop", "office", 0),
    ]
    schema = "config_name string, hostname string, geonetworklocation string, total_days bigint"
    shared_settings = {
        "dest_project_id": "p",
        "dest_table_id": "s_{}",
        "table_id": "web",
        "query_path": "q",
    }
    configs_df = make_df(spark, rows, schema).withColumns(
        {c: F.lit(v) for c, v in shared_settings.items()}
    )
    configs_df = configs_df.withColumn("dest_dataset_id", F.col("config_name"))

    site_configs = load_sites(configs_df, database, {"web": config.source}, {"q": None})
    tables = refresh_sites(spark, site_configs, TODAY)
    revenue_by_site = {
        name: sorted(read_revenue_by_day(table).collect())
        for name, table in tables.items()
    }
    assert revenue_by_site == {
        "main": [("20240302", 2), ("20240303", 3)],
        "MAIN": [("20240303", 3)],
        "quoted": [],
        "keeps all": [("20240301", 1), ("20240302", 2), ("20240303", 3)],
    }
    assert tables["quoted"].days() == ["20240302", "20240303"]


def test_refresh_sites_writes_every_retained_day_since_first_shard(
    spark, config, tmp_path
):
    write_file(tmp_path / "sessions" / "old.parquet", [session(hit(), date="20230225")])
    tables = refresh_sites(spark, [("site", replace(config, total_days=10**12))], TODAY)
    assert tables["site"].days() == day_range("20230225", "20240303")


def test_each_site_uses_its_configured_source_query_and_destination(
    spark, config, database, tmp_path
):
    sources = {"web": config.source, "lost": f"{tmp_path}/missing"}
    sources["app"] = write_file(
        tmp_path / "app", [session(purchase_hit("A-1", 5), date=DAYS[-1], total=9)]
    )
    (tmp_path / "skus.sql").write_text(
        "SELECT sku, revenue FROM IDENTIFIER(:purchases)"
    )
    queries = {
        "report": None,
        "networks": str(NETWORK_TRAFFIC),
        "skus": f"{tmp_path}/skus.sql",
    }
    rows = [
        ("web", "report", "a_{}"),
        ("app", "report", "A_{}"),
        ("web", "networks", "b_{}"),
    ]
    rows += [
        ("app", "skus", "{}_c"),
        ("lost", "report", "d_{}"),
        ("web", "unknown", "e_{}"),
    ]
    rows += [
        ("unknown", "report", "f_{}"),
        ("web", "report", "g_{}"),
        ("app", "report", "g_{}"),
    ]
    schema = (
        "config_name string, table_id string, query_path string, dest_table_id string"
    )
    shared_settings = {
        "dest_project_id": "my-shop",
        "dest_dataset_id": "web",
        "total_days": 1,
    }
    shared_settings |= {"hostname": "shop", "geonetworklocation": "office"}
    configs_df = make_df(spark, [(str(n), *row) for n, row in enumerate(rows)], schema)
    configs_df = configs_df.withColumns(
        {name: F.lit(value) for name, value in shared_settings.items()}
    )

    tables = run_daily_jobs(
        spark, load_sites(configs_df, database, sources, queries), TODAY
    )
    assert sorted(tables) == ["0", "1", "2", "3"]
    assert tables["0"].name == f"{database}.my_shop__web__a"

    def read_output(table_id):
        return read_destination(spark, database, f"my-shop.web.{table_id}")

    assert [read_output(f"{name}_20240303").first().user_revenue for name in "aA"] == [
        3,
        9,
    ]
    assert_rows(read_output("b_20240303"), [("d'or", 1, 1, 3)])
    assert_rows(read_output("20240303_c"), [("A", 5)])
    for missing_table_id in ("a_20240302", "d_20240303", "g_20240303"):
        with pytest.raises(FileNotFoundError):
            read_output(missing_table_id)


def test_retention_is_applied_per_site(spark, config):
    long_retention_config = replace(
        config, destination=f"{config.destination}_2", total_days=2
    )
    site_configs = [("short", config), ("long", long_retention_config)]
    refresh_sites(spark, site_configs, date(2024, 3, 3))
    days_by_site = {
        name: table.days()
        for name, table in refresh_sites(spark, site_configs, TODAY).items()
    }
    assert days_by_site == {"short": ["20240303"], "long": ["20240302", "20240303"]}


def test_template_overrides_built_in_report(spark, config):
    # Synthetic SQL injection payload that would alter the query if it were interpolated.
    traffic_rules = replace(RULES, network="x' OR 'a' = 'b")
    template_config = replace(
        config, query_path=str(NETWORK_TRAFFIC), traffic=traffic_rules
    )
    refresh_day(spark, template_config, TODAY)
    assert_rows(
        refresh_day(spark, template_config, TODAY).read(),
        [("d'or", 1, 1, 3, "20240303")],
    )


def test_template_can_define_functions_before_query(spark, tmp_path):
    (tmp_path / "query.sql").write_text("""-- doubles a number;
           CREATE OR REPLACE TEMPORARY FUNCTION twice(n BIGINT) RETURN 2 * n;
           -- next statement
           -- counts rows;
           SELECT twice(visitid), :note, 'a;\nb' FROM IDENTIFIER(:source);
        """)
    sessions_df = make_df(spark, [session(visit=21)])
    result_df = run_template(sessions_df, tmp_path / "query.sql", {"note": ";\n"})
    assert_rows(result_df, [(42, ";\n", "a;\nb")])


@pytest.mark.parametrize(
    "edit",
    [
        "2.6 AS n, 'a' AS s",
        "2 AS n, 'a' AS s, 10 AS visitors",
        "2 AS n",
        "1 AS report_day",
    ],
)
def test_template_schema_mismatch_fails_before_write(spark, database, tmp_path, edit):
    def materialize(select_list):
        (tmp_path / "query.sql").write_text(f"SELECT {select_list}")
        sessions_df = make_df(spark, [])
        table_name = f"{database}.custom"
        return materialize_query(
            sessions_df, tmp_path / "query.sql", {}, table_name, DAYS[0]
        )

    materialize("1 AS n, 'a' AS s")
    table = materialize("'b' AS s, 2 AS n")
    with pytest.raises(ValueError, match="column"):
        materialize(edit)
    assert_rows(table.read(), [(2, "b", DAYS[0])])


def test_template_reproduces_visitor_kpis(spark, tmp_path):
    (tmp_path / "query.sql").write_text(
        """SELECT fullvisitorid, date, sum(micros) / 1e6 AS user_revenue, max(searched) AS flag,
             max(if(earning > 0, 1, NULL)), flag * user_revenue, sum(net),
             if(user_revenue > 0, 1, NULL), if(user_revenue > 0, flag, NULL), sum(earning)
           FROM (SELECT *, totals.totalTransactionRevenue AS micros FROM IDENTIFIER(:sessions))
           LEFT JOIN (
             SELECT session_id, max(freq) AS searched, sum(net_revenue) AS net,
               sum(click) FILTER (WHERE net_revenue > 0) AS earning
             FROM IDENTIFIER(:records) GROUP BY session_id
           ) USING (session_id)
           GROUP BY fullvisitorid, date
           UNION ALL
           SELECT fullvisitorid, date, user_revenue, results.* EXCEPT (search_data)
           FROM IDENTIFIER(:report)"""
    )
    sessions_df = make_df(spark, generate_messy_sessions(200))
    kpis_df = visitor_day_kpis(
        summarize_sessions(eligible_sessions(sessions_df, RULES))
    )
    expected = kpis_df.select(
        "fullvisitorid", "date", "user_revenue", *MEASURE_COLUMNS
    ).collect()
    assert_rows(
        run_template(sessions_df, tmp_path / "query.sql", vars(RULES)), expected * 2
    )


def test_sql_functions_match_column_functions(spark, tmp_path):
    texts = [*LABELS, *SKUS, " Calça\t& -Blusa_1- ", "A-B-C-d"]
    rows = [(text, path, "shard") for text in texts for path in PATHS]
    input_df = make_df(spark, rows, "t string, p string, table_suffix string")
    (tmp_path / "query.sql").write_text(
        """SELECT t, p, fold_accents(t), slug(t), is_results_page(t, p), parent_sku(t)
           FROM IDENTIFIER(:source)"""
    )
    text, path = F.col("t"), F.col("p")
    expected_columns = (
        without_accents(text),
        slug(text),
        is_results_page(text, path),
        parent_sku(text),
    )
    result_df = run_template(input_df, tmp_path / "query.sql", {})
    assert_rows(result_df, input_df.select(text, path, *expected_columns))


def test_missing_template_parameter_fails_before_write(spark, database):
    sessions_df = make_df(spark, [session(hit())])
    table_name = f"{database}.traffic"
    with pytest.raises(AnalysisException, match="network"):
        materialize_query(
            sessions_df, NETWORK_TRAFFIC, {"hostname": "shop"}, table_name, "20240301"
        )
    assert not spark.catalog.tableExists(table_name)


def test_export_load_is_idempotent(spark, database):
    # Synthetic input: one valid line repeated within and across files, and one truncated line.
    valid_json = json.dumps(
        {"fullVisitorId": "7", "visitId": 1, "date": "20240301", "hits": [{}]}
    )
    lines = [
        ("a", 1, valid_json),
        ("a", 1, valid_json),
        ("a", 2, valid_json),
        ("a", 3, valid_json[:9]),
    ]
    schema = "file_name string, line_no bigint, json_text string"
    loader = ExportLoader(spark, f"{database}.sessions")
    loader.load(make_df(spark, lines, schema))
    loader.load(make_df(spark, [*lines, ("b", 1, valid_json)], schema))

    loaded_df = loader.sessions.read().select("file_name", "line_no", F.size("hits"))
    assert_rows(loaded_df, [("a", 1, 1), ("a", 2, 1), ("b", 1, 1)])
    assert loader.sessions.partitions() == [("20240301",)]
    assert_rows(loader.quarantine.read(), [("a", 3, "malformed", valid_json[:9])])


@pytest.mark.parametrize(
    "order", [("intraday", "daily"), ("daily", "intraday", "daily")]
)
def test_merges_are_order_independent(spark, database, order):
    early = datetime(2024, 3, 1)
    late = datetime(2024, 3, 2)
    sessions_by_source = {
        "intraday": [
            session(hit(), hit(), visit=1, landed_at=late),
            session(hit(), hit(), visit=2, landed_at=early),
            session(hit(), visit=2, landed_at=late),
            session(hit(), visit=3, date=""),
        ],
        "daily": [
            session(hit(), visit=1, landed_at=early),
            session(hit(), visit=1, landed_at=early, total=-1),
            *[session(hit(), visit=None)] * 2,
        ],
    }
    current = CurrentSessions(spark, f"{database}.current")
    for source in order:
        current.merge(make_df(spark, sessions_by_source[source]), source)
    assert_rows(
        current.sessions.read().select(
            "visitid", "date", "source", F.size("hits"), "totals.*"
        ),
        [
            (1, "20240301", "daily", 1, -1e6),
            (2, "20240301", "intraday", 1, None),
            (3, "", "intraday", 1, None),
        ],
    )
    assert current.quarantine.read().count() == 2


def test_interrupted_merge_does_not_lose_sessions(spark, database, monkeypatch):
    current = CurrentSessions(spark, f"{database}.current")
    current.merge(
        make_df(spark, [session(hit(), visit=1), session(hit(), visit=2)]), "intraday"
    )
    (old_version_file,) = current.sessions.read().inputFiles()
    daily_df = make_df(spark, [session(hit(), visit=2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "drop_partitions", stop)
        current.merge(daily_df, "daily")
    for old_version_exists in (True, False):
        assert Path(urlparse(old_version_file).path).exists() == old_version_exists
        stored_df = current.sessions.read().select("visitid", "source")
        assert_rows(stored_df, [(1, "intraday"), (2, "daily")])
        current.merge(daily_df, "daily")


@pytest.mark.parametrize("stopped_in", ["add_partitions", "drop_old_versions"])
def test_interrupted_erasure_completes_on_retry(
    spark, config, database, monkeypatch, stopped_in
):
    visits = [("gone", DAYS[0]), ("gone", DAYS[1]), (None, DAYS[1]), ("Gone", DAYS[2])]
    sessions = [
        session(hit(), visitor=visitor, date=day, total=1) for visitor, day in visits
    ]
    sessions += [
        session(hit(), visitor=visitor, table_suffix="a/B") for visitor in ("gone", "v")
    ]
    store = SessionStore(spark, f"{database}.sessions")
    store.load(make_df(spark, sessions))
    reports = refresh.store_days(store.table.read(), config, DAYS)
    unaffected_files = list_partition_files(reports, DAYS[2]), list_partition_files(
        store.table, f"sessions_{DAYS[2]}"
    )

    visitors_df = make_df(
        spark, [("gone",), ("gone",), (None,)], "fullvisitorid string"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, stopped_in, stop)
        store.erase(visitors_df, config, TODAY)
    store.erase(visitors_df, config, TODAY)
    assert store.erase(visitors_df, config, TODAY) == []

    all_versions_df = spark.table(store.table.name)
    assert_rows(all_versions_df.select("fullvisitorid"), [(None,), ("Gone",), ("v",)])
    assert reports.days() == DAYS
    assert_rows(read_revenue_by_day(reports), [(DAYS[1], 1), (DAYS[2], 1)])
    assert all(unaffected_files)
    assert unaffected_files == (
        list_partition_files(reports, DAYS[2]),
        list_partition_files(store.table, f"sessions_{DAYS[2]}"),
    )
