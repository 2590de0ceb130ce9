"""Compare the named queries with DuckDB or plain Python on sample data mixed with messy rows."""

import json
import re
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from searchtrail.days import parse_day
from searchtrail.functions.text import ACCENTED_LETTERS
from searchtrail.plans.catalog import named_queries
from searchtrail.plans.cross_check import SQL_FOLDER, cross_check_sql
from searchtrail.schemas import session_schema
from tests.builders import RULES, make_arrow_table, write_file
from tests.compare import assert_matches_sql, assert_rows
from tests.messy import generate_messy_sessions

QUERY_NAMES = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    sample_dir = data_dir / "sf0.001"
    tables_dir = tmp_path_factory.mktemp("tables")
    tables = "intraday_sessions session_export_lines hit_feed report_configs refresh_requests"
    for name in tables.split():
        shutil.copyfile(sample_dir / f"{name}.parquet", tables_dir / f"{name}.parquet")
    write_file(
        tables_dir / "web_sessions.parquet" / "messy.parquet",
        generate_messy_sessions(800),
    )
    shutil.copyfile(
        sample_dir / "web_sessions.parquet",
        tables_dir / "web_sessions.parquet/sample.parquet",
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            named_queries()[name](spark, folder), cross_check_sql(name), folder
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in named_queries().values())


def parse_reference_line(text):
    """Return an export line's status, session key and metrics, validating types with Arrow."""
    nulls = [None] * 6
    try:
        fields = {name.lower(): value for name, value in json.loads(text).items()}
        (row,) = make_arrow_table([fields], session_schema()).to_pylist()
    except (AttributeError, TypeError, ValueError):
        return "malformed", *nulls
    key = row["fullvisitorid"], row["visitid"], row["date"]
    if None in key:
        return "missing_key", *nulls
    try:
        parse_day(row["date"])
    except ValueError:
        return "bad_date", *nulls
    hits = row["hits"] or []
    revenue_micros = (row["totals"] or {}).get("totalTransactionRevenue")
    product_count = sum(len(hit["product"] or []) for hit in hits)
    return (
        "loaded",
        *key,
        len(hits),
        product_count,
        revenue_micros and revenue_micros / 1e6,
    )


def test_ingested_lines_match_reference_json_parser(spark, folder):
    lines = pq.read_table(f"{folder}/session_export_lines.parquet").to_pylist()
    distinct = {tuple(line.values()) for line in lines}
    expected = [
        (file, line_no, *parse_reference_line(text)) for file, line_no, text in distinct
    ]
    assert_rows(named_queries()["ingest_session_exports"](spark, folder), expected)


def reference_slugify(phrase):
    accent_map = {
        ord(char): base for base, chars in ACCENTED_LETTERS.items() for char in chars
    }
    tokens = re.split(
        r"[- \t\n\f\r]", phrase.lower().translate(accent_map).replace("&", " e ")
    )
    return "-".join(filter(None, (re.sub("[^a-z0-9_]", "", token) for token in tokens)))


def is_eligible(session):
    network = (session["geonetwork"] or {}).get("networkLocation")
    pages = [hit["page"] for hit in session["hits"] or [] if hit and hit["page"]]
    host_matches = any(
        re.search(RULES.hostname, page["hostname"] or "") for page in pages
    )
    return (
        host_matches
        and network is not None
        and not re.search(RULES.network, network.lower())
    )


def test_untracked_searches_match_reference_url_decoding(spark, folder):
    hit_counts, session_counts = Counter(), Counter()
    for session in filter(
        is_eligible, pq.read_table(f"{folder}/web_sessions.parquet").to_pylist()
    ):
        url_terms, tracked_terms = [], {""}
        for hit in filter(None, session["hits"] or []):
            if (hit["eventInfo"] or {}).get("eventCategory") == "search":
                tracked_terms.add(
                    reference_slugify(hit["eventInfo"]["eventLabel"] or "")
                )
            if match := re.search(
                "[?&]q=([^&#]*)", (hit["page"] or {}).get("pagePath") or ""
            ):
                query = match[1].replace("+", " ")
                is_decodable = query.count("%") == len(
                    re.findall("%[0-9a-fA-F]{2}", query)
                )
                url_terms.append(
                    reference_slugify(
                        unquote(query, errors="ignore") if is_decodable else query
                    )
                )
        hit_counts.update(term for term in url_terms if term not in tracked_terms)
        session_counts.update(set(url_terms) - tracked_terms)
    expected = [
        (term, count, session_counts[term]) for term, count in hit_counts.items()
    ]
    assert_rows(named_queries()["untracked_searches"](spark, folder), expected)
