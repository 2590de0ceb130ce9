"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.days import day_range
from searchtrail.jobs.sites import site_reports, stage_reports
from searchtrail.operators.graphs import connected_components
from searchtrail.operators.joins import with_group_totals
from searchtrail.operators.records import searched_terms
from searchtrail.operators.report import search_kpis
from searchtrail.plans.catalog import named_queries
from searchtrail.schemas import REPORT_FIELDS, SEARCH_FIELDS
from searchtrail.sources.sessions import scan_day, scan_days, scan_sessions
from searchtrail.workspace import broadcast_if_small, shared_folder
from tests.builders import RULES, make_df, hit, session
from tests.compare import assert_rows
from tests.messy import generate_messy_sessions


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, data_dir, explain):
    return lambda name: explain(named_queries()[name](spark, str(data_dir / "sf0.001")))


def extract_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("search_hits", 0),
        ("session_term_stats", 0),
        ("result_impressions", 0),
        ("purchases_by_sku", 0),
        ("visitor_day_kpis", 1),
        ("search_funnel", 1),
        ("last_click_attribution", 1),
        ("search_kpis", 2),
        ("term_daily_kpis", 2),
    ],
)
def test_sessions_are_scanned_once_and_hits_never_shuffled(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (
        extract_plan_nodes(plan).count("Scan"),
        extract_plan_nodes(plan).count("Exchange"),
    ) == (1, shuffles)
    assert not re.search(r"Python|Pandas|Join|Window|Exchange\nInput .*\bhits#", plan)


def test_demand_queries_prune_columns_and_push_down_date_filter(plan_of):
    plan = plan_of("trending_terms")
    assert not re.search("ReadSchema: .*(product|pagePath)", plan)
    assert re.search(r"PushedFilters: .*In\(date", plan)


def test_window_group_limit_applies_before_and_after_shuffle(plan_of):
    assert (
        extract_plan_nodes(plan_of("term_autocomplete")).count("WindowGroupLimit") == 2
    )


def test_day_filter_is_pushed_down(plan_of):
    assert "StringContains(table_suffix,_20240303)" in plan_of("scan_day")


@pytest.mark.parametrize("name", ["scan_trailing_days", "trailing_week_kpis"])
def test_trailing_week_filter_is_pushed_down(plan_of, name):
    assert "StringContains(table_suffix,_20240226)" in plan_of(name)


@pytest.mark.parametrize("first", ["20240201", "20200101"])
def test_day_filter_is_pushed_down_for_any_range_length(
    spark, data_dir, explain, first
):
    days = day_range(first, "20240303")
    sessions = scan_sessions(spark, f"{data_dir}/sf0.001/web_sessions.parquet")
    assert "StringContains(table_suffix,_20240303)" in explain(
        scan_days(sessions, days)
    )


def test_sites_share_a_pruned_scan_and_read_only_their_partition(
    spark, data_dir, explain
):
    source = f"{data_dir}/sf0.001/web_sessions.parquet"
    sites = {
        ReportConfig(source, name, RULES, 1): ["20240303"] for name in ("one", "other")
    }
    plan = explain(site_reports(spark, sites))
    assert (
        extract_plan_nodes(plan).count("Scan") == 1
        and "StringContains(table_suffix,_20240303)" in plan
    )
    for site_index, staged_df in enumerate(stage_reports(spark, sites).values()):
        assert re.search(
            rf"PartitionFilters: .*site#\d+ = {site_index}", explain(staged_df)
        )


def test_catalog_source_prunes_nested_columns(spark, database, explain):
    sessions = make_df(spark, generate_messy_sessions(200))
    table_name = f"{database}.sessions"
    sessions.write.saveAsTable(table_name)
    plan = explain(searched_terms(scan_sessions(spark, table_name, SEARCH_FIELDS)))
    assert re.search("ReadSchema: .*eventLabel", plan)
    assert not re.search("ReadSchema: .*(product|pagePath)", plan)
    assert_rows(
        search_kpis(scan_sessions(spark, table_name, REPORT_FIELDS)),
        search_kpis(sessions),
    )


def test_day_filter_prunes_partitions(spark, tmp_path, explain):
    source = str(tmp_path / "sessions")
    make_df(spark, [session(hit())]).write.partitionBy("table_suffix").parquet(source)
    plan = explain(scan_day(scan_sessions(spark, source), "20240301"))
    assert re.search("PartitionFilters: .*20240301", plan)


def test_broadcast_hint_applies_only_within_row_limit(spark, explain):
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, join_strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        joined = new_spark.range(100).join(
            broadcast_if_small(new_spark.range(10), limit), "id"
        )
        assert join_strategy in extract_plan_nodes(explain(joined))


def test_group_totals_join_splits_skewed_partition(spark, explain):
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    new_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    new_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    df = new_spark.range(0, 20_000, numPartitions=8).withColumn(
        "k", F.greatest("id", F.lit(19_000))
    )
    totals = with_group_totals(df, ["k"], size=F.count("*"))
    assert max(row.size for row in totals.collect()) == 19_001
    assert "skew=true" in explain(totals)


def test_size_estimates_do_not_compound_across_graph_iterations(spark, capsys):
    connected_components(spark.range(20).withColumn("to", F.col("id") + 1)).explain(
        "cost"
    )
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
