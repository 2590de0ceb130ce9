"""Compare sketch estimates with exact counts on inputs large enough to fill the sketches."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from searchtrail.analytics import sketches
from tests.builders import make_df, search_session


def test_term_reach(spark):
    large_df = spark.range(200_000).select(
        F.lit("hot"),
        (F.col("id") % 100_000).cast("string"),
        (F.col("id") % 4 == 0).cast("long"),
    )
    schema = "search string, fullvisitorid string, click bigint"
    edge_cases_df = make_df(
        spark, [("", "", 0), ("", "a", 1), ("", "a", 1), ("nobody", None, 1)], schema
    )
    reach = {
        row[0]: row[1:]
        for row in sketches.approx_term_reach(edge_cases_df.union(large_df)).collect()
    }
    assert reach.pop("hot") == pytest.approx((200_000, 100_000, 25_000), rel=0.03)
    assert reach == {"": (3, 2, 1), "nobody": (1, 0, 0)}


def test_rolling_searchers_are_estimated_from_stored_daily_sketches(spark, database):
    visitors = {
        date(2024, 1, 1): range(30_000),
        date(2024, 1, 7): range(20_000, 40_000),
        date(2024, 1, 8): range(39_000, 41_000),
        date(2024, 1, 29): range(3),
    }
    records = [(f"{day:%Y%m%d}", str(n)) for day, ids in visitors.items() for n in ids]
    records += [("20240230", "a"), (None, "a"), ("20240115", None)]
    records = make_df(spark, records, "date string, fullvisitorid string")
    daily_sketches = sketches.SearcherSketches(spark, f"{database}.sketches")
    daily_sketches.store(records.filter(F.col("date") <= "20240107"))
    daily_sketches.store(records.filter(F.col("date") >= "20240107"))

    estimates = {row.day: row[1:] for row in daily_sketches.rolling().collect()}
    assert estimates.keys() == visitors.keys()
    for day, estimate in estimates.items():
        exact = [
            len(
                {
                    n
                    for d, ids in visitors.items()
                    if 0 <= (day - d).days < window
                    for n in ids
                }
            )
            for window in (1, 7, 28)
        ]
        assert estimate == pytest.approx(exact, rel=0.03)
    assert (
        daily_sketches.table.read().agg(F.max(F.length("sketch"))).first()[0] < 17_000
    )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_size(spark):
    counts = Counter({f"t{n}": max(1, 6_000 // n) for n in range(1, 60_000)})
    labels = [*counts.elements(), None, "???"]
    total = counts.total()
    sessions = [search_session(*labels[start::2_000]) for start in range(2_000)]
    heavy_hitters = sketches.approx_heavy_terms(make_df(spark, sessions)).collect()

    heavy_terms = {row.search for row in heavy_hitters}
    assert heavy_terms >= {
        term for term, count in counts.items() if count >= 0.002 * total
    }
    assert heavy_terms <= {
        term for term, count in counts.items() if count >= 0.001 * total
    }
    assert all(
        abs(row.searches - counts[row.search]) <= 0.0002 * total
        for row in heavy_hitters
    )
    assert {row.total_searches for row in heavy_hitters} == {total}


def test_revenue_quantiles(spark):
    count = 100_000
    large_df = spark.range(-5, count + 1).select(F.lit("20240301"), F.lit(1), "id")
    schema = "date string, search_flg bigint, user_revenue double"
    small_df = make_df(spark, [(None, None, 7.5), (None, None, None)], schema)
    small_group, large_group = (
        sketches.approx_revenue_quantiles(small_df.union(large_df))
        .orderBy("date")
        .collect()
    )
    assert small_group == (None, False, 1, 7.5, 7.5, 7.5)
    assert large_group[:3] == ("20240301", True, count)
    for quantile, estimate in zip((0.5, 0.9, 0.99), large_group[3:], strict=True):
        assert math.isclose(estimate, quantile * count, abs_tol=0.001 * count)
