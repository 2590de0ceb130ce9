"""Search suggestions: autocomplete, spelling corrections and clusters of related terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.analytics.terms import term_demand
from searchtrail.operators.graphs import connected_components
from searchtrail.operators.joins import join_aggregate, with_group_totals
from searchtrail.operators.ranking import top_per_group
from searchtrail.workspace import materialize, repartition_for_fanout

# Matches any single character. Never appears in a slug.
_WILDCARD = "*"


def term_autocomplete(
    records: DataFrame, count: int = 5, max_prefix_length: int = 10
) -> DataFrame:
    """Return the top terms for each `typed` prefix, ranked by visitors who clicked a result.

    Counting only distinct visitors who clicked keeps bots and unsuccessful searches out of the
    suggestions. Prefixes are generated up to `max_prefix_length` characters.
    """
    terms = (
        records.filter((F.col("click") == 1) & (F.col("search") != ""))
        .filter(F.col("fullvisitorid").isNotNull())
        .groupBy("search")
        .agg(F.count_distinct("fullvisitorid").alias("visitors"))
    )
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("search"), F.lit(max_prefix_length))
    )
    candidates = terms.withColumn("keys", F.explode(prefix_lengths)).withColumn(
        "typed", F.left("search", "keys")
    )
    order = [F.desc("visitors"), "search"]
    suggestions = top_per_group(candidates, ["typed"], order, count, "suggestion_rank")
    return suggestions.select("typed", "suggestion_rank", "search", "visitors")


def _splice(length: int, replacement: Column | str) -> Column:
    """Replace `length` characters of the term at position `at` with `replacement`."""
    return F.overlay("search", F.lit(replacement), F.col("at"), length)


def _generate_edit_patterns(spans: DataFrame, *edits: Column) -> DataFrame:
    """Apply each edit at every position of a candidate span, returning one row per `pattern`."""
    positions = spans.withColumn("at", F.explode(F.sequence("first", "last")))
    return positions.select(
        "search", "sessions", F.explode(F.array(*edits)).alias("pattern")
    )


def _find_candidate_edit_spans(demand: DataFrame, min_session_ratio: int) -> DataFrame:
    """Find the spans, from `first` to `last`, where a term may be one edit away from another.

    A span qualifies if a far more or far less frequent term has the same text around it. Splitting
    a term of length n into sqrt(n) spans keeps even very long terms cheap. Terms of different
    lengths both use the span boundaries of the shorter one.
    """
    length = F.length("search")
    shorter_length = F.col("shorter")
    offset = F.col("skipped")
    width = F.sqrt(shorter_length).cast("int") + 1
    # Skip one extra character after the span to allow a transposition across its boundary.
    prefix = F.left("search", offset)
    suffix = F.right("search", shorter_length - offset - width - 1)
    spans = (
        repartition_for_fanout(demand, "search")
        .withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("skipped", F.explode(F.sequence(F.lit(0), shorter_length, width)))
        .withColumns({"first": offset + 1, "last": offset + width})
        .withColumn("surroundings", F.xxhash64(shorter_length, prefix, suffix))
    )
    meets_ratio = (F.max("sessions") >= min_session_ratio * F.min("sessions")).alias(
        "contrast"
    )
    candidate_keys = spans.groupBy("surroundings").agg(meets_ratio).filter("contrast")
    candidates = join_aggregate(spans, candidate_keys, ["surroundings"])
    return candidates.select("search", "sessions", "first", "last")


def spelling_corrections(records: DataFrame, min_session_ratio: int = 5) -> DataFrame:
    """Map each rare term to the most frequent term one edit away.

    The correction must have at least `min_session_ratio` times the term's sessions. Terms are
    joined on edit patterns, with a wildcard for a substituted or inserted character. Only a
    pattern's most frequent term can be the correction, so the join has one match per pattern
    without losing any results.
    """
    if min_session_ratio <= 1:
        raise ValueError("dominance must be above 1")
    spans = materialize(
        _find_candidate_edit_spans(materialize(term_demand(records)), min_session_ratio)
    )
    substitution = _splice(1, _WILDCARD)
    insertion = _splice(0, _WILDCARD)
    deletion = _splice(1, "")
    transposition = _splice(2, F.reverse(F.substring("search", F.col("at"), 2)))
    sort_key = F.struct(
        (-F.col("sessions")).alias("negated"), F.col("search").alias("term")
    )
    best_per_pattern = (
        _generate_edit_patterns(
            spans.filter(F.col("sessions") >= min_session_ratio),
            substitution,
            insertion,
            deletion,
            transposition,
        )
        .groupBy("pattern")
        .agg(F.min(sort_key).alias("best"))
    )
    lookup_patterns = _generate_edit_patterns(spans, substitution).union(
        spans.select("search", "sessions", "search")
    )
    return (
        lookup_patterns.join(best_per_pattern, "pattern")
        .filter(-F.col("best.negated") >= min_session_ratio * F.col("sessions"))
        .groupBy("search", "sessions")
        .agg(F.min("best").alias("best"))
        .withColumns(
            {
                "correction": F.col("best.term"),
                "correction_sessions": -F.col("best.negated"),
            }
        )
        .drop("best")
    )


def term_clusters(records: DataFrame) -> DataFrame:
    """Cluster terms that are connected, directly or transitively, through clicked products.

    A term is linked to a product once two distinct visitors clicked it under that term. Each
    cluster is named after its lexicographically smallest term.
    """
    term_skus = materialize(
        records.filter(F.col("search") != "")
        .select("search", "fullvisitorid", F.explode_outer("clicked_skus").alias("sku"))
        .groupBy("search", "sku")
        .agg((F.min("fullvisitorid") < F.max("fullvisitorid")).alias("is_shared"))
    )
    edges = term_skus.filter(F.col("is_shared") & (F.col("sku") != ""))
    # Represent each product by its smallest term, so the graph contains only terms.
    representatives = edges.groupBy("sku").agg(F.min("search").alias("owner"))
    components = connected_components(
        join_aggregate(edges, representatives, ["sku"]).select("search", "owner")
    )

    sku_counts = term_skus.select("search", F.lit(0).alias("skus")).union(
        representatives.select("owner", F.lit(1))
    )
    members = materialize(
        sku_counts.groupBy("search")
        .agg(F.sum("skus").alias("skus"))
        .join(components.withColumnRenamed("node", "search"), "search", "left")
        .select("search", F.coalesce("root", "search").alias("cluster_term"), "skus")
    )
    clustered = with_group_totals(
        members, ["cluster_term"], cluster_size=F.count("*"), cluster_skus=F.sum("skus")
    )
    return clustered.select("search", "cluster_term", "cluster_size", "cluster_skus")
