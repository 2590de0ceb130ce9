"""Model tests: exact checks for deterministic algorithms, held-out accuracy for the rest."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from searchtrail.analytics.reranking import evaluate_reranking
from searchtrail.models.click_rate import ClickModel
from searchtrail.models.embeddings import find_nearest_terms, term_embeddings
from searchtrail.models.forecast import term_demand_forecast
from searchtrail.models.position_bias import position_bias_model
from searchtrail.models.propensity import PropensityModel
from searchtrail.models.recommendations import term_product_recommendations
from searchtrail.models.segmentation import visitor_segments
from searchtrail.plans import learning
from searchtrail.plans.cross_check import cross_check_sql
from tests.builders import (
    purchase_hit,
    click,
    make_df,
    hit,
    search,
    search_session,
    session,
)
from tests.compare import assert_rows

IMPRESSIONS = "search string, sku string, position bigint, clicked boolean"
CUTOFF = date(2024, 2, 26)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def facts(folder):
    """Yield a function that fetches (day, *columns) for a SQL query's rows with valid dates."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW web_sessions AS FROM '{folder}/web_sessions.parquet'"
        )
        yield lambda name, columns: conn.sql(
            f"""SELECT day, {columns} FROM ({cross_check_sql(name)})
                JOIN ({cross_check_sql("valid_days")}) USING (date)"""
        ).fetchall()


def fit_reference_click_model(rows):
    """Estimate attractiveness per (term, SKU) and examination probability per position with EM."""
    params = defaultdict(lambda: 0.5)
    for _ in range(10):
        posteriors = defaultdict(list)
        for term, sku, position, clicked in rows:
            a, e = params[term, sku], params[position]
            posteriors[term, sku].append(1 if clicked else a * (1 - e) / (1 - a * e))
            posteriors[position].append(1 if clicked else e * (1 - a) / (1 - a * e))
        params = {key: fmean(values) for key, values in posteriors.items()}
    return params


def test_position_bias_matches_reference_implementation(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["", "a", "b"]),
            f"P{rng.randrange(25)}",
            pos,
            rng.random() < 0.6 / pos,
        )
        for pos in rng.choices([1, 2, 3, 7], k=250)
    ]
    rows += [("sure", "P0", 9, True)] * 2
    params = fit_reference_click_model(rows)
    counts = Counter(row[:3] for row in rows)
    expected = [
        (*key, count, params[key[:2]], params[key[2]]) for key, count in counts.items()
    ]
    assert_rows(position_bias_model(make_df(spark, rows, IMPRESSIONS)), expected)


def test_reranking_matches_reference_implementation(spark, folder, facts):
    rows = facts("impressions", "sid, segment, search, sku, position, clicked")
    training = [row[3:] for row in rows if row[0] < CUTOFF]
    examination = defaultdict(lambda: 0.5, fit_reference_click_model(training))
    scores = Counter((term, sku) for term, sku, _, clicked in training if clicked)
    listings = defaultdict(list)
    totals = defaultdict(lambda: np.zeros(4))
    for day, *listing_key, term, sku, pos, clicked in rows:
        if day >= CUTOFF:
            listings[term, *listing_key].append((-scores[term, sku], pos, clicked))
    for (term, *_), results in listings.items():
        moves = list(
            zip(sorted(results), sorted(pos for _, pos, _ in results), strict=True)
        )
        weights = [
            examination[new] / examination[old]
            for (_, old, clicked), new in moves
            if clicked
        ]
        totals[term] += (
            1,
            any(old != new for (_, old, _), new in moves),
            len(weights),
            sum(weights),
        )
    expected = [
        (t, *n.tolist(), n[3] / n[2] if n[2] else None) for t, n in totals.items()
    ]
    assert_rows(learning.evaluate_reranking(spark, folder), expected)


def test_reranking_weights_clicks_by_examination_ratio(spark):
    schema = "search string, shown array<string>, chosen array<string>"
    rows = [("a", ["P", "", "Q", "P"], ["Q"])] * 2 + [
        ("b", ["P", "Q"], ["Q"]),
        ("c", ["P"], []),
    ]
    scores = make_df(
        spark, [("a", "Q", 2.5)], "search string, sku string, score double"
    )
    actual = evaluate_reranking(
        make_df(spark, rows, schema), scores, lambda position: 1 / position
    )
    assert_rows(
        actual, [("a", 2, 2, 2, 6, 3), ("b", 1, 0, 1, 1, 1), ("c", 1, 0, 0, 0, None)]
    )


def test_many_impressions_outweigh_the_prior(spark, tmp_path):
    row_id = F.col("id")
    is_rare = F.col("id") < 200_000
    impressions = spark.range(400_000).select(
        F.lit("a").alias("search"),
        F.when(is_rare, "rare").otherwise("popular").alias("sku"),
        F.lit(1).cast("long").alias("position"),
        (row_id % F.when(is_rare, 1_000).otherwise(5) == 0).alias("clicked"),
    )
    model = ClickModel.fit(impressions, str(tmp_path))
    scored = model.score(impressions.drop("clicked").distinct())
    rates = {row.sku: row.probability for row in scored.collect()}
    assert rates == pytest.approx({"rare": 0.001, "popular": 0.2}, rel=0.05)


def test_click_model_beats_mean_ctr_baseline(spark, folder, facts):
    impressions = facts("impressions", "clicked")
    mean_ctr = fmean(clicked for day, clicked in impressions if day < CUTOFF)
    scored = learning.result_click_model(spark, folder).collect()
    assert len(scored) == sum(day >= CUTOFF for day, _ in impressions)

    def log_loss(predict):
        return -fmean(
            math.log(predict(r) if r.clicked else 1 - predict(r)) for r in scored
        )

    assert log_loss(lambda row: row.probability) < 0.97 * log_loss(lambda row: mean_ctr)


@pytest.mark.parametrize("training", [[], [("a", "P", 1, True)] * 500])
def test_saved_click_model_scores_unseen_impressions(spark, tmp_path, training):
    ClickModel.fit(make_df(spark, training, IMPRESSIONS), str(tmp_path))
    unseen = make_df(
        spark, [("a", "P", 1, False), ("new", "Q", 99, False)], IMPRESSIONS
    )
    scored = ClickModel(spark, str(tmp_path)).score(unseen).collect()
    assert [0 < row.probability < 1 for row in scored] == [True, True]


def test_propensity_ranks_buyers_above_non_buyers(spark, folder):
    scored = learning.conversion_propensity(spark, folder).collect()
    buyer_scores = np.array([row.probability for row in scored if row.converted])
    non_buyer_scores = np.array(
        [row.probability for row in scored if not row.converted]
    )
    auc = (np.sign(buyer_scores[:, None] - non_buyer_scores).mean() + 1) / 2
    assert auc > 0.8


@pytest.mark.parametrize("buyers", [0, 5])
def test_propensity_has_no_target_leakage_from_checkout_or_revenue(
    spark, tmp_path, buyers
):
    browsing = [search("red"), hit(action="3")]
    checkout = [hit(action="5"), purchase_hit("A-1", 10)]
    abandoned = session(*browsing)
    completed = session(*browsing, *checkout, total=10)
    training = [session(hit())] * 10 + [abandoned] * 5 + [completed] * buyers
    PropensityModel.fit(make_df(spark, training), str(tmp_path / "model"))
    model = PropensityModel(spark, str(tmp_path / "model"))
    abandoned_row, completed_row = model.score(
        make_df(spark, [abandoned, completed])
    ).collect()
    assert (abandoned_row.converted, completed_row.converted) == (False, True)
    assert 0 < abandoned_row.probability == completed_row.probability < 1


def test_recommendations_beat_popularity_baseline(spark, folder, facts):
    pairs = [row for row in facts("clicked_pairs", "search, sku") if all(row)]
    training = {(term, sku) for day, term, sku in pairs if day < CUTOFF}
    held_out = {(term, sku) for _, term, sku in pairs} - training
    terms = {term for term, _ in training}
    popularity = Counter(sku for _, sku in training)
    top_skus = sorted(popularity, key=lambda sku: (-popularity[sku], sku))
    baseline = {
        (t, s)
        for t in terms
        for s in [s for s in top_skus if (t, s) not in training][:10]
    }

    rows = learning.term_product_recommendations(spark, folder).collect()
    recommended = {(row.search, row.sku) for row in rows}
    assert len(recommended) == len(rows) == 10 * len(terms)
    assert not recommended & training
    assert len(recommended & held_out) > len(baseline & held_out)


def test_recommendations_are_limited_to_available_products(spark):
    records = [
        ("red-hat", ["A"]),
        ("red-cap", ["B"]),
        ("sock", ["C", ""]),
        ("all", [*"ABC"]),
    ]
    records += [("", ["D"]), ("unclicked", [])]
    recommendations = term_product_recommendations(
        make_df(spark, records, "search string, clicked_skus array<string>")
    )
    ranked_skus = defaultdict(str)
    for row in recommendations.orderBy("suggestion_rank").collect():
        ranked_skus[row.search] += row.sku
    assert ranked_skus == {"red-hat": "BC", "red-cap": "AC", "sock": "AB"}


def test_visitor_segments_have_low_within_cluster_variance(spark, folder):
    visitors = learning.visitor_segments(spark, folder).collect()
    points = np.log1p(np.maximum([row[1:5] for row in visitors], 0))
    segments = np.array([row.segment for row in visitors])
    assert set(segments) == set(range(5))
    centers = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.99
    assert ((points - centers[segments]) ** 2).sum() < 0.3 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [0, 2, 5, 6])
def test_segment_count_is_capped_by_distinct_profiles(spark, distinct):
    profiles = [
        (1, 0, 0, float(n))
        for n in range(distinct)
        for _ in range(200 if n == 0 else 1)
    ]
    schema = "sessions bigint, records bigint, clicked bigint, revenue double"
    segments = {
        row.segment
        for row in visitor_segments(make_df(spark, profiles, schema)).collect()
    }
    assert segments == set(range(min(distinct, 5)))


def test_forecast_beats_seasonal_naive_baseline(spark, folder, facts):
    demand = Counter(facts("records", "search"))
    rows = learning.term_demand_forecast(spark, folder).collect()
    assert len(rows) == 7 * len({term for day, term in demand if term and day < CUTOFF})
    assert all(
        row.actual == demand[row.day, row.search] and row.forecast >= 0 for row in rows
    )
    model_sse = sum((row.forecast - row.actual) ** 2 for row in rows)
    naive_sse = sum(
        (demand[row.day - timedelta(days=7), row.search] - row.actual) ** 2
        for row in rows
    )
    assert model_sse < 0.8 * naive_sse


def test_forecast_tracks_level_shifts_without_lookahead(spark):
    history = [
        ("steady", f"202402{day:02}") for day in range(1, 22) for _ in range(100)
    ]
    history += [
        ("rising" if day > 14 else "gone", f"202402{day:02}") for day in range(1, 22)
    ] * 50
    future = [("steady", "20240222"), ("new", "20240223"), ("undated", "2024")] * 900

    def run_forecast(records):
        df = make_df(spark, records, "search string, date string")
        return term_demand_forecast(df, date(2024, 2, 22)).drop("actual").collect()

    history_only_forecast = run_forecast(history)
    assert_rows(run_forecast(history + future), history_only_forecast)
    levels = {row.search: row.forecast for row in history_only_forecast}
    assert levels == pytest.approx({"steady": 100, "rising": 50, "gone": 0}, abs=1)


def test_terms_sharing_clicked_products_are_synonyms(spark):
    rng = random.Random(8)
    sessions = [search_session("alone"), search_session("???", None)]
    for _ in range(900):
        topic = rng.randrange(8)
        term = f"{topic}x{rng.randrange(4)}"
        sessions.append(
            session(search(term), click(term, f"P{topic}{rng.randrange(6)}"))
        )
    rows = {
        row.search: row for row in term_embeddings(make_df(spark, sessions)).collect()
    }

    assert rows.pop("alone").synonyms == []
    assert len(rows) == 32
    for term, row in rows.items():
        assert set(row.synonyms) == {other for other in rows if other[0] == term[0]} - {
            term
        }
        cosines = [np.dot(row.vector, rows[other].vector) for other in row.synonyms]
        assert row.similarities == pytest.approx(
            sorted(cosines, reverse=True), abs=1e-5
        )
        assert np.linalg.norm(row.vector) == pytest.approx(1)


@pytest.mark.parametrize("shared_part", [0, 1])
def test_nearest_terms_have_high_recall_in_large_context(spark, shared_part):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(5_000, 64)) + shared_part
    points = np.repeat(centers, 2, axis=0) + rng.normal(size=(10_000, 64)) / 3
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(index), point) for index, point in enumerate(points.tolist())]
    vectors = make_df(spark, rows, "search string, vector array<float>")
    weights = vectors.select("search", F.lit("shared").alias("context"))
    nearest = find_nearest_terms(weights, vectors, count=1).collect()
    assert sum(int(row.search) ^ 1 == int(row.synonym) for row in nearest) > 9_700


def test_nearest_terms_match_brute_force_search(spark):
    points = np.random.default_rng(1).normal(size=(4_600, 32))
    # Identical vectors tie on similarity, so the term name must break the tie.
    points[::100] = points[0]
    points[-1] = -points[-2]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    terms = [f"{index:04}" for index in range(len(points))]
    contexts = {
        "hot": (0, 4_500),
        "overlapping": (4_400, 4_597),
        "opposed": (4_598, 4_600),
    }
    shares_context = np.zeros((len(points), len(points)), bool)
    for start, end in contexts.values():
        shares_context[start:end, start:end] = True
    np.fill_diagonal(shares_context, False)
    cosines = (points.astype(float) @ points.astype(float).T).round(6) * shares_context
    expected = {
        (terms[i], terms[j], rank): cosines[i, j]
        for i, top_k in enumerate(np.argsort(-cosines, axis=1, kind="stable")[:, :5])
        for rank, j in enumerate(top_k, 1)
        if cosines[i, j] > 0
    }

    vectors = make_df(
        spark, list(zip(terms, points.tolist())), "search string, vector array<float>"
    )
    members = [
        (term, context) for context, (a, b) in contexts.items() for term in terms[a:b]
    ]
    rows = find_nearest_terms(
        make_df(spark, members, "search string, context string"), vectors
    ).collect()
    actual = {(row.search, row.synonym, row.place): row.similarity for row in rows}
    assert len(actual.keys() & expected.keys()) == len(expected) == len(rows)
    assert actual == pytest.approx(expected)
