"""Tests for shard scans, export parsing and the catalog tables that store results."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchtrail.days import day_range
from searchtrail.operators.hits import project_products
from searchtrail.schemas import PRODUCT_SCHEMA, SEARCH_FIELDS, session_schema
from searchtrail.sources.exports import parse_export_lines, read_export_files
from searchtrail.sources.sessions import (
    scan_day,
    scan_days,
    scan_sessions,
    scan_trailing_days,
    shard_days,
    union_sessions,
)
from searchtrail.sources.streams import session_stream
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import scratch_database
from tests.builders import make_df, hit, session, write_file
from tests.compare import assert_rows


def test_wildcard_source_derives_suffix_from_directory_name(spark, tmp_path):
    for suffix in ("s_20240301", "s_extra_20240301", "s_20240302", "s_scratch"):
        write_file(
            tmp_path / f"web_{suffix}" / "web_1.parquet",
            [session(hit(), visitor=suffix)],
        )
    sessions = scan_sessions(spark, f"{tmp_path}/web_*", SEARCH_FIELDS)
    assert shard_days(sessions) == ["20240301", "20240302"]
    assert_rows(
        scan_day(sessions, "20240301").select("fullvisitorid", "table_suffix"),
        [("s_20240301", "s_20240301"), ("s_extra_20240301", "s_extra_20240301")],
    )


def test_wildcard_source_supports_streaming(spark, tmp_path):
    write_file(tmp_path / "web_app_20240302" / "part.parquet", [session(hit())])
    rows = []
    writer = (
        session_stream(spark, f"{tmp_path}/web_*").select("table_suffix").writeStream
    )
    writer = writer.foreachBatch(lambda batch_df, _: rows.extend(batch_df.collect()))
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    assert rows == [("app_20240302",)]


def test_scan_day_skips_shards_for_other_days(spark, tmp_path):
    write_file(tmp_path / "web_s_20240301" / "part.parquet", [session(hit())])
    (tmp_path / "web_s_20240302").mkdir()
    # Deliberately corrupt test file: reading it would fail the job.
    (tmp_path / "web_s_20240302" / "part.parquet").write_text("not a Parquet file")
    assert (
        len(scan_day(scan_sessions(spark, f"{tmp_path}/web_*"), "20240301").collect())
        == 1
    )


def test_day_filter_pushdown_keeps_all_matching_shards(spark):
    days = day_range("20221220", "20240310")
    suffixes = [
        *days,
        "20240230",
        "2024",
        "202403",
        "2024023",
        "202402261",
        "202403031",
        "2024022",
    ]
    shards = make_df(
        spark, [(f"s_{suffix}",) for suffix in suffixes], "table_suffix string"
    )
    for requested_days in (days[5:-5], days[::3], []):
        assert_rows(
            scan_days(shards, requested_days).select("report_day"), zip(requested_days)
        )
    expected = [
        (f"s_{suffix}",) for suffix in suffixes if "20240226" <= suffix <= "20240303"
    ]
    assert_rows(scan_trailing_days(shards, date(2024, 3, 4)), expected)


def test_reads_sessions_from_catalog(spark):
    make_df(spark, [session(hit())]).createOrReplaceTempView("exported_sessions")
    assert scan_sessions(spark, "exported_sessions").count() == 1


def test_rejects_unknown_hit_field():
    with pytest.raises(ValueError, match="hit_fields"):
        session_schema({"hitNumber", "referrer"})


def test_union_matches_nested_fields_by_name(spark):
    daily = make_df(
        spark, [([(1, "click")],)], "hits array<struct<number:int,action:string>>"
    )
    schema = "device string, hits array<struct<label:string,number:int>>"
    intraday = make_df(spark, [("mobile", [("red", 2)])], schema)
    assert_rows(
        union_sessions(daily, intraday, daily),
        [([(1, "click", None)], None)] * 2 + [([(2, None, "red")], "mobile")],
    )


def test_project_products_drops_extra_fields(spark):
    schema = f"products array<struct<brand string, {PRODUCT_SCHEMA.toDDL()}>>"
    hits = make_df(spark, [([("Acme", "A", True, 1, 2.0)],), (None,)], schema)
    assert_rows(project_products(hits), [([("A", True, 1, 2.0)],), ([],)])


def test_export_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        tmp_path / "a.json": ["x" * (n % 7) for n in range(2_000)],
        tmp_path / "b.json": ["é"],
    }
    for path, lines in files.items():
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (p.name, n, text)
        for p, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    lines_df = read_export_files(new_spark, str(tmp_path))
    assert_rows(
        lines_df.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        expected,
    )


def make_export_line(**fields):
    return json.dumps(
        {"fullVisitorId": "7", "visitId": 1, "date": "20240301", **fields}
    )


# Synthetic export lines by expected status; most are deliberately invalid.
LINES_BY_STATUS = {
    "loaded": [
        make_export_line(),
        f"  {make_export_line()}\r",
        make_export_line(fullVisitorId=7, date=20240301),
        make_export_line(
            device={"kind": [1]},
            fault="none",
            hits=[None, {"product": [{"productPrice": 5}]}],
        ),
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            "interrupted",
            f"[{make_export_line()}]",
            make_export_line()[:-1],
        ),
        *(
            f"{make_export_line()} x",
            f"{make_export_line()}{make_export_line()}",
            f"{make_export_line()},{make_export_line()}",
            f"{make_export_line()}]}}",
        ),
        *(
            make_export_line().replace('"', "'"),
            f'{make_export_line()}],"x":[1',
            f'{make_export_line()},"x":1',
        ),
        *(
            make_export_line(visitId="1"),
            make_export_line(visitId=1.5),
            make_export_line(visitId=2**63),
            make_export_line(visitId=""),
        ),
        *(
            make_export_line(hits="many"),
            make_export_line(hits={}),
            make_export_line(hits=[1]),
            make_export_line(hits=[{"hitNumber": "last"}]),
        ),
        make_export_line(hits=[{"product": [{"isClick": "yes"}]}, {}]),
        make_export_line(totals={"totalTransactionRevenue": float("nan")}),
        make_export_line(date=None, totals=[]),
    ],
    "missing_key": [
        "{}",
        make_export_line(visitId=None, date="soon"),
        make_export_line().replace("visitId", "visitid"),
    ],
    "bad_date": [
        make_export_line(date=""),
        make_export_line(date="20240230"),
        make_export_line(date="2024-03-01"),
    ],
}


def test_export_lines_get_first_matching_status(spark):
    cases = [
        (text, status) for status, texts in LINES_BY_STATUS.items() for text in texts
    ]
    parsed = parse_export_lines(
        make_df(spark, [case[:1] for case in cases], "json_text string")
    )
    rows = parsed.collect()
    assert [(row.json_text, row.status) for row in rows] == cases
    assert [row.session[:3] for row in rows if row.session] == [
        ("7", 1, "20240301")
    ] * 4


@pytest.fixture
def table(spark, database):
    day_table = DayTable(spark, f"{database}.numbers", StructType.fromDDL("n bigint"))
    df = make_df(
        spark, [(1, "20240301"), (2, "20240302")], "n bigint, report_day string"
    )
    day_table.replace_days(df, ["20240301", "20240302", "20240303"])
    return day_table


def test_write_day_overwrites_partition_even_with_empty_input(spark, table):
    table.write_day(make_df(spark, [(3,)], "n bigint"), "20240303")
    table.write_day(make_df(spark, [], "n bigint"), "20240301")
    assert table.days() == ["20240301", "20240302", "20240303"]
    assert_rows(table.read(), [(2, "20240302"), (3, "20240303")])
    with pytest.raises(FileExistsError):
        table.write_day(make_df(spark, [(4,)], "n bigint"), "20240301", replace=False)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    for day in ("20240301", "20240304"):
        with pytest.raises(Exception, match="stopped"):
            table.write_day(spark.range(100).select(failing_col.alias("n")), day)
    assert table.days() == ["20240301", "20240302", "20240303"]
    assert_rows(table.read(), [(1, "20240301"), (2, "20240302")])


def test_drop_days_deletes_partition_files(table):
    dropped, retained = (
        Path(urlparse(file).path) for file in sorted(table.read().inputFiles())
    )
    table.drop_days(["20240301", "19990101"])
    assert (dropped.exists(), retained.exists()) == (False, True)
    assert table.days() == ["20240302", "20240303"]


def test_rejects_tables_not_created_by_searchtrail(spark, database):
    spark.sql(f"CREATE TABLE {database}.theirs (n bigint) USING parquet")
    schema = StructType.fromDDL("n bigint")
    with pytest.raises(ValueError, match="not created by searchtrail"):
        DayTable(spark, f"{database}.theirs", schema)
    with pytest.raises(ValueError, match="not a table name"):
        DayTable(spark, "parquet.`/some/path`", schema)


def test_preserves_files_not_created_by_searchtrail(spark, database):
    location = f"{spark.catalog.getDatabase(database).locationUri}/forgotten.data"
    spark.range(1).write.parquet(location)
    with pytest.raises(ValueError, match="not created by searchtrail"):
        DayTable(spark, f"{database}.forgotten", StructType.fromDDL("n bigint"))
    assert not spark.catalog.tableExists(f"{database}.forgotten")
    assert spark.read.parquet(location).count() == 1


def test_table_is_recovered_from_storage_location(spark, tmp_path):
    original_name, recovered_name = (
        f"{scratch_database(spark, f'{tmp_path}/a b')}.numbers" for _ in range(2)
    )
    df = make_df(spark, [(1, "20240301")], "n bigint, report_day string")
    table = DayTable(spark, original_name, StructType.fromDDL("n bigint"))
    table.replace_days(df, ["20240301", "20240302"])
    assert DayTable(spark, recovered_name).days() == ["20240301", "20240302"]
    assert_rows(DayTable(spark, recovered_name).read(), df)
