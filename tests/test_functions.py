"""Table-driven tests for the column functions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from searchtrail.days import day_key, day_range, days_before, parse_day
from searchtrail.functions.arrays import map_groups, total
from searchtrail.functions.dates import epoch_micros, shard_day, to_day
from searchtrail.functions.purchases import parent_sku
from searchtrail.functions.text import slug, slug_trigrams, without_accents
from searchtrail.functions.urls import (
    decode_query,
    is_results_page,
    raw_query,
    refinements,
)
from searchtrail.operators.enrich import normalize_date_keys
from tests.builders import make_df


def evaluate_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_without_accents_replaces_only_mapped_lowercase_letters(spark):
    cases = {"ação": "acao", "ø ÿ ñ ẽ": "o y n e", "É ý ß é": "É ý ß é", None: None}
    assert_function_outputs(spark, without_accents, cases)


def test_slug(spark):
    cases = {
        "Calça & Blusa": "calca-e-blusa",
        " Vêlo&Dranç ": "velo-e-dranc",
        "&": "e",
        "-red ! widget!": "red-widget",
        "straße_1": "strae_1",
        "a\t\r\n\fb": "a-b",
        "a\x0bb c": "abc",
        "İstanbul": "istanbul",
        "クカ ???": "",
        None: None,
    }
    assert_function_outputs(spark, slug, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("-& _aÃ")), min_size=20
    )
)
def test_slug_is_idempotent(spark, phrases):
    slugs = evaluate_column_function(spark, slug, phrases)
    assert evaluate_column_function(spark, slug, slugs) == slugs


def test_trigrams_ignore_word_order_and_duplicates(spark):
    trigrams = [" a ", " re", "ed ", "red"]
    assert_function_outputs(
        spark, slug_trigrams, {"red-a": trigrams, "a-red-red": trigrams, "": []}
    )


def test_results_page_requires_every_word_in_path(spark):
    cases = [
        ("red shoe", "/?q=shoe+red", True),
        ("Tênis", "/?q=TENIS", True),
        ("Tênis", "/?q=Tênis", True),
        ("out", "/checkout", True),
        ("", "/", True),
        ("red  shoe", "/?q=red+shoe", True),
        ("Tênis", "/?q=tênis", False),
        ("tênis", "/?q=t%C3%AAnis", False),
        ("red shoe", "/?q=red", False),
        (None, "/", None),
        ("", None, None),
    ]
    df = make_df(spark, [case[:2] for case in cases], "phrase string, path string")
    assert df.select("*", is_results_page(df.phrase, df.path)).collect() == cases


def test_parent_sku(spark):
    cases = {
        "sku0-000": "sku0",
        "AA-BB-CC-42": "AA-BB-CC",
        "sku0-4xl": "sku0",
        "A-B-C-d": "A-B",
        "A\rB-1": "A\rB",
        "-9": "",
        "sku0-xl": None,
        "sku0-": None,
        None: None,
    }
    assert_function_outputs(
        spark,
        parent_sku,
        cases | {sku: sku for sku in ("", "sku0", "AA-BB-CC", "A-B-C-D-E")},
    )


def test_url_query_is_decoded_unless_percent_encoding_is_malformed(spark):
    cases = {
        "/find?q=t%C3%AAnis+azul&q=other": "tênis azul",
        "/find?from=bar&q=a%26b#top": "a&b",
        "/find?q=50%+off%20now": "50% off%20now",
        "/find?faq=no": "",
        None: None,
    }
    assert_function_outputs(spark, lambda path: decode_query(raw_query(path)), cases)


def test_refinements(spark):
    cases = {
        "/?Q=x&Sort=Up&sort=Up&flag&=1&a=b=c#d=e": [
            ("sort", "Up"),
            ("flag", ""),
            ("a", "b=c"),
        ],
        "/sort=up": [],
    }
    assert_function_outputs(spark, refinements, cases)


INVALID_DATE_KEYS = ["", "2024-02-12", "20240230", "2024212", "20240229 ", "20240229\n"]
INVALID_DATE_KEYS += ["00000101", "２０２４０２２９"]


def test_day_key_must_be_valid_eight_digit_date(spark):
    valid_cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    assert_function_outputs(
        spark, to_day, valid_cases | dict.fromkeys([*INVALID_DATE_KEYS, None])
    )
    assert {
        day_key(day): parse_day(key) for key, day in valid_cases.items()
    } == valid_cases


@pytest.mark.parametrize("key", INVALID_DATE_KEYS)
def test_invalid_run_date_is_rejected(key):
    with pytest.raises(ValueError, match="is not a day"):
        parse_day(key)


def test_day_ranges():
    assert day_range("20240228", "20240301") == ["20240228", "20240229", "20240301"]
    assert days_before(date(2024, 3, 1), 2) == ["20240228", "20240229"]
    with pytest.raises(ValueError, match="ends before"):
        day_range("20240302", "20240301")


def test_invalid_date_keys_are_flagged_or_raise_in_strict_mode(spark):
    keys_df = make_df(
        spark, [("20171010",), (None,), ("",), ("2017-10-10",)], "date string"
    )
    assert normalize_date_keys(keys_df, pattern="dd/MM/yyyy").drop(
        "date"
    ).collect() == [
        ("valid", "10/10/2017"),
        ("missing", None),
        ("missing", None),
        ("invalid", None),
    ]
    assert len(normalize_date_keys(keys_df.limit(3), strict=True).collect()) == 3
    with pytest.raises(PySparkException, match="2017-10-10"):
        normalize_date_keys(keys_df, strict=True).collect()


def test_shard_day(spark):
    names = [
        "s_20240301",
        "s_app_20240301",
        "s_20240301_restored",
        "s_20240301_2",
        "s_scratch",
    ]
    assert evaluate_column_function(spark, shard_day, names) == [
        "20240301",
        "20240301",
        "20240301",
        "2",
        None,
    ]
    suffix_days = evaluate_column_function(
        spark, lambda name: shard_day(name, at_end=True), names
    )
    assert suffix_days == ["20240301", "20240301", None, "2", None]


def test_epoch_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 7),
    ]
    assert evaluate_column_function(
        spark, epoch_micros, timestamps, "timestamp_ntz"
    ) == [-1, 1_710_037_800_000_007]


def test_total_is_null_without_non_null_elements(spark):
    arrays = [[1.0, None, 2.0], [None], [], None]
    assert evaluate_column_function(spark, total, arrays, "array<double>") == [
        3.0,
        None,
        None,
        None,
    ]


def test_map_groups_includes_null_key(spark):
    def sum_by_key(items):
        return map_groups(items, "key", lambda group: total(group.amount))

    arrays = [[("b", 1), (None, 2), ("b", 4), ("a", 8), (None, 16)], [], None]
    data_type = "array<struct<key:string,amount:int>>"
    assert evaluate_column_function(spark, sum_by_key, arrays, data_type) == [
        [18, 8, 5],
        [],
        None,
    ]
