"""Tests for streaming jobs with late data, duplicate deliveries, restarts and batch replays."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig
from searchtrail.operators.records import session_term_stats
from searchtrail.operators.report import search_kpis
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.schemas import FEED_HIT_SCHEMA, session_schema
from searchtrail.sources.sessions import scan_days
from searchtrail.sources.streams import hit_stream, session_stream
from searchtrail.streaming import hit_log, tables
from searchtrail.streaming.reports import IncrementalReports, TermTotals
from searchtrail.streaming.searches import SearchClicks, SearchWindows
from searchtrail.streaming.sessions import (
    ActivitySessions,
    AssembledSessions,
    RawHitIngestion,
    LiveTermKpis,
)
from tests.builders import (
    MIDNIGHT,
    RULES,
    SESSION_SCHEMA,
    purchase_hit,
    click,
    feed_hit,
    make_df,
    hit,
    results_page_hit,
    search,
    session,
    write_file,
)
from tests.compare import assert_rows
from tests.messy import generate_messy_sessions
from tests.workload import rows_handled


class StreamingJobHarness:
    """Write files to a landing directory and restart a streaming job to process each one."""

    def __init__(self, spark, folder, job, schema=FEED_HIT_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.schema = schema
        self.files = 0

    def deliver(self, rows, *, crash=False):
        """Write `rows` and run the job. With `crash`, fail between write and commit, then retry."""
        self.files += 1
        write_file(self.folder / "landing" / f"{self.files}.parquet", rows, self.schema)
        if crash:
            original_process = self.job.process

            def process_then_fail(batch_df, batch_id):
                original_process(batch_df, batch_id)
                raise InterruptedError("stopped before the commit")

            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(self.job, "process", process_then_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    self._drain()
        return self._drain()

    def _drain(self):
        read_stream = hit_stream if self.schema is FEED_HIT_SCHEMA else session_stream
        stream_df = read_stream(self.spark, str(self.folder / "landing"))
        return self.job.drain(stream_df, str(self.folder / "progress"))


@pytest.fixture
def constant_compaction(monkeypatch):
    """Force every batch to compact tables before reading them."""
    monkeypatch.setattr(tables, "MAX_VERSIONS", 1)


def timestamp_at(offset_minutes):
    return MIDNIGHT + timedelta(minutes=offset_minutes)


@pytest.fixture(scope="module")
def random_hits():
    """Generate minute-aligned hits around two midnights so many fall exactly on time boundaries."""
    rng = random.Random(3)
    events = [
        search("Red"),
        search("red!"),
        search("???"),
        search(None),
        purchase_hit("A-1", 5),
        hit(),
    ]
    events += [click("red", "A")] * 3 + [
        click("hat", "B", category="search", label="hat")
    ]
    return [
        feed_hit(
            hit_id,
            rng.choice([0, 1440]) + rng.randrange(-100, 200, 5),
            rng.choice(events),
            visitor=rng.choice(["shared"] * 6 + ["a", "b", None]),
            visit=rng.choice([1, 1, 1, 2, None]),
            delay=rng.choice([0, 60, 61, 3000]),
        )
        for hit_id in range(300)
    ]


def deliver_out_of_order(harness, hits):
    """Deliver hits in three overlapping batches; the last adds new hits for the first day only."""
    late_hits = [h for h in hits[::2] if h["hit_time"] < MIDNIGHT]
    other_hits = [h for h in hits if h not in late_hits]
    harness.deliver(other_hits[:120] + other_hits[:10])
    harness.deliver(other_hits[100:], crash=True)
    return harness.deliver(late_hits + other_hits[:20])


@pytest.mark.usefixtures("constant_compaction")
def test_incremental_reports_match_batch_job(spark, database, tmp_path):
    config = ReportConfig(
        str(tmp_path / "landing"), f"{database}.reports", RULES, total_days=4
    )
    job = IncrementalReports(spark, config, today=date(2024, 3, 4))
    harness = StreamingJobHarness(spark, tmp_path, job, SESSION_SCHEMA)
    sessions = generate_messy_sessions(200)
    harness.deliver(sessions[:120])
    result_df = harness.deliver(sessions[120:], crash=True)

    retained_df = scan_days(
        make_df(spark, sessions), ["20240229", "20240301", "20240303"]
    )
    expected_df = search_kpis(eligible_sessions(retained_df, RULES), by=["report_day"])
    assert_rows(result_df, expected_df.select(result_df.columns))

    unchanged_files = {file for file in result_df.inputFiles() if "=20240301" in file}
    job.today = date(2024, 3, 5)
    late_sessions = [session(hit(), date=day) for day in ("20240229", "20240304")]
    result_df = harness.deliver(
        [*late_sessions, session(hit(), date="20240302", network="office")]
    )
    assert job.reports.days() == ["20240301", "20240302", "20240303", "20240304"]
    assert result_df.filter("report_day = '20240302'").isEmpty()
    assert unchanged_files and unchanged_files <= set(result_df.inputFiles())


@pytest.mark.usefixtures("constant_compaction")
def test_term_totals_count_duplicate_rows_but_not_replayed_batches(
    spark, database, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, TermTotals(spark, f"{database}.totals", RULES), SESSION_SCHEMA
    )
    sessions = generate_messy_sessions(150)
    harness.deliver(sessions)
    result_df = harness.deliver(sessions[:5], crash=True)
    stats_df = session_term_stats(
        eligible_sessions(make_df(spark, sessions + sessions[:5]), RULES)
    )
    aggs = (
        F.count("*"),
        F.sum("click"),
        F.count("bounce"),
        F.sum("net_revenue"),
        F.max("landed_at"),
    )
    assert_rows(result_df, stats_df.groupBy("search").agg(*aggs))


def test_raw_hits_are_ingested_exactly_once(spark, database, tmp_path, random_hits):
    harness = StreamingJobHarness(
        spark, tmp_path, RawHitIngestion(spark, f"{database}.hits")
    )
    expected = [
        (
            *h.values(),
            h["hit_time"].date(),
            h["received_at"] - h["hit_time"] > timedelta(hours=1),
        )
        for h in random_hits
    ]
    assert_rows(deliver_out_of_order(harness, random_hits), expected)


def test_sessions_are_assembled_incrementally(spark, database, tmp_path):
    job = AssembledSessions(spark, f"{database}.sessions")
    harness = StreamingJobHarness(spark, tmp_path, job)
    retry_hit = feed_hit(20, 2, purchase_hit("A-1", 99, number=2), delay=5)
    anonymous_hit = feed_hit(30, 0, visitor=None)
    harness.deliver(
        [retry_hit, feed_hit(3, 3, hit("/bye")), feed_hit(4, 1440), anonymous_hit]
    )
    first_hit = feed_hit(1, 1, hit("/hi"), network=None)
    original_hit = feed_hit(2, 2, purchase_hit("A-1", 10))
    result_df = harness.deliver(
        [first_hit, original_hit, retry_hit, anonymous_hit], crash=True
    )

    assert result_df.schema.simpleString() == session_schema().simpleString()
    assert_rows(
        result_df.select("date", "geonetwork.*", "hits.page.pagePath", "totals.*"),
        [
            ("20240310", None, ["/hi", "/paid", "/bye"], 10e6),
            ("20240311", "home", ["/"], None),
        ],
    )
    assert_rows(job.quarantine.rows().select("hit_id"), [(30,)])


@pytest.mark.usefixtures("constant_compaction")
def test_later_hits_retract_live_kpis(spark, database, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, LiveTermKpis(spark, f"{database}.live", RULES)
    )
    result_df = harness.deliver(
        [
            *(feed_hit(1, 0, search("red")), feed_hit(3, 0, click("red+hat", "A"))),
            feed_hit(4, 0, purchase_hit("A-1", 10.1)),
            *(
                feed_hit(5, 0, search("cap"), visit=2),
                feed_hit(6, 0, results_page_hit("cap"), visit=2),
            ),
            feed_hit(9, 0, search("staff"), visit=3),
        ]
    )
    assert_rows(
        result_df.drop("date"),
        [("red", 1, 1, 0, 10.1), ("cap", 1, 0, 1, None), ("staff", 1, 0, 0, None)],
    )
    reattribution_hit = feed_hit(2, 0, search("hat"))
    exit_retraction_hit = feed_hit(7, 0, visit=2)
    internal_hit = feed_hit(8, 0, visit=3, network="office")
    result_df = harness.deliver(
        [reattribution_hit, exit_retraction_hit, internal_hit], crash=True
    )
    assert_rows(
        result_df.drop("date"),
        [("red", 1, 0, 0, None), ("hat", 1, 1, 0, 10.1), ("cap", 1, 0, 0, None)],
    )


def test_live_revenue_outside_decimal_range_is_reported_and_retracted(spark, database):
    job = LiveTermKpis(spark, f"{database}.live", RULES)
    prices = [
        ("huge", 1e30),
        ("endless", -math.inf),
        ("undefined", math.nan),
        ("undefined", 5),
    ]
    hits = [
        feed_hit(10 * visit_id + hit_number, 0, event, visit=visit_id)
        for visit_id, (term, price) in enumerate(prices)
        for hit_number, event in enumerate(
            [search(term), click(term, "A"), purchase_hit("A-1", price)], 1
        )
    ]

    def process_and_get_revenue(batch_id, rows):
        job.process(make_df(spark, rows, FEED_HIT_SCHEMA), batch_id)
        return {row.search: str(row.net_revenue) for row in job.result().collect()}

    assert process_and_get_revenue(0, hits) == {
        "huge": "1e+30",
        "endless": "-inf",
        "undefined": "nan",
    }
    assert (
        process_and_get_revenue(1, [feed_hit(20, 0, visit=2, network="office")])[
            "undefined"
        ]
        == "5.0"
    )


@pytest.fixture(scope="module")
def busy_feed(spark, tmp_path_factory):
    """Write 200,000 synthetic searches for one day, 25% anonymous, and return the Parquet path."""
    row_id = F.col("id")
    feed_path = str(tmp_path_factory.mktemp("feed") / "hits")
    event_time = F.col("hit_time") + F.make_dt_interval(secs=row_id % 86_400)
    column_overrides = {
        "hit_id": row_id,
        "fullvisitorid": F.when(row_id % 4 > 0, (row_id % 50_000).cast("string")),
        "visitid": F.when(row_id % 4 > 0, F.col("visitid")),
        "hitnumber": row_id,
        "hit_time": event_time,
        "received_at": event_time,
        "eventlabel": F.concat(F.lit("t"), row_id % 5_000),
    }
    template_df = make_df(spark, [feed_hit(0, 0, search("t"))], FEED_HIT_SCHEMA)
    hits_df = template_df.withColumn(
        "id", F.explode(F.expr("sequence(1L, 200000L)"))
    ).withColumns(column_overrides)
    hits_df.drop("id").write.parquet(feed_path)
    return feed_path


@pytest.mark.parametrize(
    "make",
    [
        AssembledSessions,
        SearchWindows,
        SearchClicks,
        lambda *args: LiveTermKpis(*args, RULES),
    ],
    ids=["sessions", "windows", "clicks", "live"],
)
def test_small_batch_avoids_full_log_scan(spark, database, busy_feed, make):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "4")
    job = make(isolated_spark, f"{database}.feed")
    job.process(job.prepare(isolated_spark.read.parquet(busy_feed)), 0)
    new_hits = [feed_hit(-1, 600, search("t1"), visitor="1")]
    new_hits += [feed_hit(-2, 600, search("t1"), visitor=None, visit=None)]
    with rows_handled(isolated_spark) as row_counts:
        job.process(job.prepare(make_df(isolated_spark, new_hits, FEED_HIT_SCHEMA)), 1)
    assert 0 < row_counts["read"] < 25_000
    assert row_counts["shuffled"] < 200 and 0 < row_counts["written"] < 20


def test_log_retention_drops_and_ignores_expired_hits(spark, database, monkeypatch):
    job = RawHitIngestion(spark, f"{database}.hits", log_days=1)
    for batch_id, today in enumerate([date(2024, 3, 11), date(2024, 3, 12)]):
        monkeypatch.setattr(hit_log, "current_day", lambda today=today: today)
        hits = [feed_hit(10 * batch_id, 0), feed_hit(10 * batch_id + 1, 1440)]
        job.process(make_df(spark, hits, FEED_HIT_SCHEMA), batch_id)
    assert_rows(job.result().select("hit_id"), [(1,), (11,)])


def test_sliding_windows_match_python_reference(spark, database, tmp_path, random_hits):
    windows = {}
    for h in random_hits:
        if h["eventlabel"]:
            latest_start = h["hit_time"] - timedelta(minutes=h["hit_time"].minute % 15)
            for offset in (0, 15, 30, 45):
                key = latest_start - timedelta(minutes=offset), h[
                    "eventlabel"
                ].lower().strip("?!")
                windows.setdefault(key, []).append(h["fullvisitorid"])
    expected = [
        (*key, len(visitors), len(set(visitors) - {None}))
        for key, visitors in windows.items()
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, SearchWindows(spark, f"{database}.windows")
    )
    assert_rows(deliver_out_of_order(harness, random_hits), expected)


def test_search_click_join_matches_brute_force(
    spark, database, tmp_path, random_hits, monkeypatch
):
    # Only the last batch is small enough to broadcast, so both join strategies are exercised.
    monkeypatch.setattr(hit_log, "BROADCAST_ROWS", 60)

    def get_visit_key(h):
        return h["fullvisitorid"], h["visitid"]

    clicks = [h for h in random_hits if h["product"] and h["product"][0]["isClick"]]
    expected = []
    for h in random_hits:
        if h["eventcategory"]:
            visit_clicks = [
                c
                for c in clicks
                if get_visit_key(c) == get_visit_key(h) and None not in get_visit_key(h)
            ]
            delays_ms = [
                (c["hit_time"] - h["hit_time"]) // timedelta(milliseconds=1)
                for c in visit_clicks
            ]
            delays_ms = [delay_ms for delay_ms in delays_ms if 0 < delay_ms <= 600_000]
            expected.append((h["hit_id"], len(delays_ms), min(delays_ms, default=None)))
    harness = StreamingJobHarness(
        spark, tmp_path, SearchClicks(spark, f"{database}.clicks")
    )
    assert_rows(deliver_out_of_order(harness, random_hits).drop("search"), expected)


@pytest.mark.usefixtures("constant_compaction")
def test_activity_sessions_match_python_reference(
    spark, database, tmp_path, random_hits
):
    expected = []
    for visitor in ("shared", "a", "b"):
        sessions = []
        visitor_hits = [h for h in random_hits if h["fullvisitorid"] == visitor]
        for h in sorted(visitor_hits, key=lambda h: h["hit_time"]):
            if not sessions or h["hit_time"] - sessions[-1][-1]["hit_time"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(h)
        for session_hits in sessions:
            search_count = sum(h["eventcategory"] == "search" for h in session_hits)
            order_count = sum(h["action_type"] == "6" for h in session_hits)
            time_range = session_hits[0]["hit_time"], session_hits[-1]["hit_time"]
            expected.append(
                (visitor, *time_range, len(session_hits), search_count, order_count)
            )
    harness = StreamingJobHarness(
        spark, tmp_path, ActivitySessions(spark, f"{database}.activity")
    )
    assert_rows(deliver_out_of_order(harness, random_hits), expected)


def test_late_hit_merges_sessions_across_midnight(spark, database, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, ActivitySessions(spark, f"{database}.activity")
    )
    assert harness.deliver([feed_hit(1, -30), feed_hit(2, 30)]).count() == 2
    assert_rows(
        harness.deliver([feed_hit(3, 0)]),
        [("v", timestamp_at(-30), timestamp_at(30), 3, 0, 0)],
    )


def test_compaction_preserves_current_rows(spark, database, monkeypatch):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 3)
    schema = "name string, n bigint, day string"
    table = tables.KeyedTable(
        spark, f"{database}.keyed", schema, key=["name"], day="day"
    )

    def to_df(*rows):
        return make_df(spark, rows, schema)

    table.upsert(
        to_df(("a", 0, "mon"), ("b", 0, "mon"), ("c", 0, "mon"), ("a", 0, "tue")), 0
    )
    table.upsert(
        to_df(("a", 1, "mon")), 1, replacing=to_df(("a", 0, "mon"), ("b", 0, "mon"))
    )
    table.upsert(to_df(("a", 2, "mon")), 2)
    for _ in range(2):
        table.upsert(to_df(("a", 3, "mon")), 3)

    assert sorted(table.table.partitions()) == [
        ("mon", "6"),
        ("mon", "7"),
        ("tue", "1"),
    ]
    assert_rows(table.current(), [("a", 3, "mon"), ("c", 0, "mon"), ("a", 0, "tue")])
    assert_rows(
        table.current(before=3), [("a", 2, "mon"), ("c", 0, "mon"), ("a", 0, "tue")]
    )
    with pytest.raises(RuntimeError, match="ahead of this stream's checkpoint"):
        table.upsert(to_df(("a", 9, "mon")), 0)


def test_interrupted_compaction_does_not_expose_duplicates(
    spark, database, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    log = hit_log.HitLog(spark, f"{database}.log", FEED_HIT_SCHEMA.toDDL())

    def ingest_batch(batch_id):
        log.admit(
            make_df(spark, [feed_hit(0, 0), feed_hit(batch_id, 0)], FEED_HIT_SCHEMA),
            batch_id,
        )

    def fail_drop_partitions(_partitions):
        raise InterruptedError

    ingest_batch(0)
    ingest_batch(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(log.table, "drop_partitions", fail_drop_partitions)
        ingest_batch(2)
    assert_rows(log.rows().select("hit_id"), [(0,), (1,)])

    for batch_id in (2, 3, 4):
        ingest_batch(batch_id)
    assert_rows(log.rows().select("hit_id"), [(n,) for n in range(5)])
    assert sorted(version for _, version in log.table.partitions()) == ["4", "8", "9"]
