"""Test the analytics that SQL cannot express against brute-force Python implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from searchtrail.analytics.audits import untracked_searches
from searchtrail.analytics.baskets import frequent_term_sets
from searchtrail.analytics.journeys import (
    query_reformulations,
    term_pagerank,
    term_purchase_probability,
)
from searchtrail.analytics.results import zero_result_redirects
from searchtrail.analytics.similarity import (
    _assign_buckets,
    _tile_buckets,
    approx_similar_terms,
)
from searchtrail.analytics.suggestions import spelling_corrections, term_clusters
from searchtrail.functions.text import slug_trigrams
from searchtrail.operators.graphs import connected_components
from searchtrail.operators.ranking import with_running_totals
from tests.builders import (
    click,
    make_df,
    hit,
    results_page_hit,
    search,
    search_session,
    session,
)
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def journeys():
    """Return (search term sequence, ended in a purchase) pairs."""
    rng = random.Random(1)
    terms = [f"t{n}" for n in range(12)]
    random_journeys = [
        (
            rng.choices(terms, weights=range(12, 0, -1), k=rng.randrange(7)),
            rng.random() < 0.3,
        )
        for _ in range(150)
    ]
    return [
        *random_journeys,
        (["t0", "dead_end"], False),
        (["start", "t1"], True),
        (["alone"], False),
    ]


@pytest.fixture(scope="module")
def journey_sessions(spark, journeys):
    """Build one session per journey, inserting null and invalid searches after the first term."""
    sessions = [
        search_session(
            *terms[:1], None, "???", *terms[1:], total=5 if purchased else None
        )
        for terms, purchased in journeys
    ]
    return make_df(spark, sessions)


def test_pagerank(journeys, journey_sessions):
    edges = Counter(
        pair for terms, _ in journeys for pair in pairwise(terms) if len(set(pair)) > 1
    )
    out_weights = Counter(source for source, _ in edges.elements())
    nodes = {term for edge in edges for term in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for term, score in scores.items() if not out_weights[term]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), count in edges.items():
            next_scores[target] += 0.85 * scores[source] * count / out_weights[source]
        scores = next_scores
    expected = [
        (
            term,
            score,
            sum(dst == term for _, dst in edges),
            sum(src == term for src, _ in edges),
        )
        for term, score in scores.items()
    ]
    assert_rows(term_pagerank(query_reformulations(journey_sessions)), expected)


@pytest.mark.parametrize("steps", [2, 20])
def test_purchase_probability(journeys, journey_sessions, steps):
    transitions = defaultdict(list)
    for terms, purchased in journeys:
        for term, next_state in pairwise([*terms, purchased]):
            transitions[term].append(next_state)
    probs = dict.fromkeys(transitions, 0.0)
    for _ in range(steps):
        state_probs = probs | {True: 1.0, False: 0.0}
        probs = {
            term: sum(map(state_probs.get, targets)) / len(targets)
            for term, targets in transitions.items()
        }
    expected = [
        (t, len(targets), targets.count(True) / len(targets), probs[t])
        for t, targets in transitions.items()
    ]
    assert_rows(term_purchase_probability(journey_sessions, steps), expected)


def test_frequent_term_sets_do_not_truncate_long_sessions(
    spark, journeys, journey_sessions
):
    common_terms = [f"t{n}" for n in range(12)]
    bot_df = make_df(
        spark, [search_session(*[f"rare{n}" for n in range(2_000)], *common_terms)] * 2
    )
    baskets = [sorted(set(terms)) for terms, _ in journeys if terms] + [
        sorted(common_terms)
    ] * 2
    counts = Counter(
        s for terms in baskets for k in (2, 3, 4) for s in combinations(terms, k)
    )
    expected = [
        (" ".join(s), len(s), n, n / len(baskets)) for s, n in counts.items() if n >= 3
    ]
    assert {size for _, size, _, _ in expected} == {2, 3, 4}
    assert_rows(frequent_term_sets(journey_sessions.union(bot_df)), expected)


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(599, leaf) for leaf in range(500, 600)]
    edges += [(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(60)]
    roots = {
        node: min(component)
        for node, component in find_connected_components(edges).items()
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows(connected_components(make_df(spark, edges, "a int, b int")), expected)


def test_term_clusters(spark):
    rng = random.Random(4)
    records = [
        (
            f"t{n}",
            rng.choice(["a", "b", "c", None]),
            [f"P{n // 2 + rng.randrange(3)}", ""],
        )
        for n in rng.choices(range(40), k=330)
    ]
    records += [
        ("unclicked", "a", []),
        ("", "a", ["P1", "P9"]),
        ("", "b", ["P1", "P9"]),
    ]
    edge_visitors = defaultdict(set)
    for term, visitor, skus in records[:-3]:
        edge_visitors[term, skus[0]] |= {visitor} - {None}
    components = find_connected_components(
        edge for edge, visitors in edge_visitors.items() if len(visitors) > 1
    )
    expected = []
    for term in {term for term, _, _ in records if term}:
        skus = {node for node in components.get(term, ()) if node.startswith("P")}
        terms = components.get(term, {term}) - skus
        expected.append((term, min(terms), len(terms), len(skus)))
    assert max(size for _, _, size, _ in expected) > 2
    schema = "search string, fullvisitorid string, clicked_skus array<string>"
    assert_rows(term_clusters(make_df(spark, records * 2, schema)), expected)


def generate_single_edit_variants(term, alphabet):
    splits = [(term[:n], term[n:]) for n in range(len(term) + 1)]
    edits = {head + tail[1:] for head, tail in splits}
    edits |= {head + tail[1::-1] + tail[2:] for head, tail in splits}
    edits |= {
        head + c + tail[n:] for head, tail in splits for c in alphabet for n in (0, 1)
    }
    return edits - {term}


def test_spelling_corrections_match_brute_force(spark):
    rng = random.Random(5)
    term_counts = {
        "".join(rng.choices("ab-", k=rng.randint(1, 6))): rng.choice(
            [1, 1, 2, 5, 10, 50]
        )
        for _ in range(250)
    }
    long_term = "".join(rng.choices("ab", k=700))
    term_counts |= {long_term: 5} | dict.fromkeys(
        sorted(generate_single_edit_variants(long_term, "ab-"))[::300], 1
    )
    expected = []
    for term, count in term_counts.items():
        candidates = [
            t
            for t in generate_single_edit_variants(term, "ab-")
            if term_counts.get(t, 0) >= 5 * count
        ]
        if candidates:
            correction = min(
                candidates, key=lambda candidate: (-term_counts[candidate], candidate)
            )
            expected.append((term, count, correction, term_counts[correction]))
    searches_df = make_df(
        spark, [(term,) for term in Counter(term_counts).elements()], "search string"
    )
    assert_rows(spelling_corrections(searches_df), expected)


@pytest.mark.parametrize("tile_terms", [500, 3])
def test_similar_terms_have_exact_scores_and_high_recall(
    spark, monkeypatch, tile_terms
):
    monkeypatch.setattr("searchtrail.analytics.similarity.TILE_TERMS", tile_terms)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(14)]
    terms = {
        "-".join(rng.choices(words, k=3)) + rng.choice(["", "s"]) for _ in range(500)
    }
    trigrams = {
        term: {
            g for word in term.split("-") for g in re.findall("(?=(...))", f" {word} ")
        }
        for term in terms
    }
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(terms), 2)
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.8
    }
    assert {0.8, 1.0} <= {score for _, _, score in expected}

    searches_df = make_df(
        spark, [(term,) for term in [*terms, *terms, ""]], "search string"
    )
    actual = [tuple(row) for row in approx_similar_terms(searches_df).collect()]
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)
    assert set(actual) <= expected


@pytest.mark.parametrize(
    "stem", ["replacement-filter-", "replacement-filter-for-model-"]
)
def test_terms_with_shared_prefix_do_not_cause_task_skew(spark, stem):
    term = F.concat(F.lit(stem), "id")
    trigrams_df = spark.range(10_000).select(
        F.col("id").alias("shape"), slug_trigrams(term)
    )
    join_sides = _tile_buckets(
        _assign_buckets(trigrams_df.toDF("shape", "trigrams"), threshold=0.8, bands=10)
    )
    left_counts, right_counts = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "tile")
        .count()
        .collect()
        for df in join_sides
    )
    right_tile_sizes = {row.tile: row["count"] for row in right_counts}
    comparisons_per_task = Counter()
    for task, tile, count in left_counts:
        assert count * right_tile_sizes[tile] < 400_000
        comparisons_per_task[task] += count * right_tile_sizes[tile]
    assert max(comparisons_per_task.values()) < comparisons_per_task.total() / 4
    assert comparisons_per_task.total() < 10_000**2 / 2


def test_redirects_only_terms_with_high_zero_result_rate(spark):
    def make_reformulation_session(term, new_term, visitor):
        hits = (
            search(term),
            results_page_hit(term),
            search(new_term),
            click(new_term, "A"),
        )
        return session(*hits, visitor=visitor)

    sessions = [session(search("hat"), results_page_hit("hat", "A"))] * 9 + [
        make_reformulation_session("hat", "cap", "a")
    ]
    sessions += [make_reformulation_session("hta", "hat", visitor) for visitor in "aab"]
    sessions += [make_reformulation_session("hta", "cap", "c"), search_session("hta")]
    assert_rows(
        zero_result_redirects(make_df(spark, sessions)), [("hta", "hat", 3, 0.75, 2, 1)]
    )


def test_untracked_searches(spark):
    paths = [
        "/?q=T%C3%AAnis",
        "/?a=1&q=tenis#x",
        "/?q=50%+off%20",
        "/?q=%FFhat",
        "/?q=%3F",
        None,
    ]
    sessions = [
        session(*map(hit, paths)),
        session(
            hit("/?q=tenis"), hit("/?q=red+shoe"), search("Red Shoe"), search(None)
        ),
        session(hit("/?q=hat", category="Search", label="hat"), None),
        session(),
    ]
    assert_rows(
        untracked_searches(make_df(spark, sessions)),
        [("tenis", 3, 2), ("50-off20", 1, 1), ("hat", 2, 2)],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot" if n % 3 else f"g{n % 4}", n) for n in range(300)]
    totals_df = with_running_totals(
        make_df(isolated_spark, rows, "g string, n bigint"),
        [F.desc("n")],
        ["g"],
        so_far=F.col("n"),
    )
    expected = [(g, n, sum(m for h, m in rows if h == g and m >= n)) for g, n in rows]
    assert_rows(totals_df, expected)
