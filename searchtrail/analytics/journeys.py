"""Analyses of transitions between search terms within a session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import count_where, map_with_next
from searchtrail.functions.hits import is_search
from searchtrail.functions.money import declared_revenue_micros
from searchtrail.functions.segments import journey, segment_outcomes
from searchtrail.operators.graphs import propagate
from searchtrail.operators.joins import join_aggregate, with_group_totals
from searchtrail.workspace import materialize

# Sentinel nodes. Slugs never contain angle brackets, so these cannot collide with a term.
_BOUGHT = "<bought>"
_LEFT = "<left>"
_POOL = "<pool>"


def query_reformulations(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Count the reformulations from each search term to the next, and how many succeeded.

    A reformulation counts as `rescued` if the first term got no result click and the second did.
    """

    def build_transition(outcome: Column, next_outcome: Column) -> Column:
        return F.struct(
            outcome.search.alias("from_search"),
            next_outcome.search.alias("to_search"),
            ((F.size(outcome.clicks) == 0) & (F.size(next_outcome.clicks) > 0)).alias(
                "rescues"
            ),
        )

    valid_outcomes = F.filter(
        segment_outcomes(tracking), lambda outcome: outcome.search != ""
    )
    reformulations = materialize(
        sessions.filter(count_where("hits", lambda hit: is_search(hit, tracking)) > 1)
        .select(F.inline(map_with_next(valid_outcomes, build_transition)))
        .filter(F.col("from_search") != F.col("to_search"))
        .groupBy("from_search", "to_search")
        .agg(F.count("*").alias("transitions"), F.count_if("rescues").alias("rescued"))
    )
    return (
        with_group_totals(reformulations, ["from_search"], leaving=F.sum("transitions"))
        .withColumn("transition_share", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def _build_edges(
    df: DataFrame, source: Column | str, target: Column | str, weight: Column
) -> DataFrame:
    return df.select(source, target, weight).toDF("source", "target", "weight")


def term_pagerank(
    reformulations: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reformulation graph to find the terms that users converge on.

    The teleport mass, including the full score of dangling nodes, is routed through one virtual
    node that distributes it uniformly across terms. Each iteration is then a single join and
    aggregation, with no global sum to collect between iterations.
    """
    links = materialize(
        reformulations.select("from_search", "to_search", "transition_share")
    )
    terms = materialize(
        links.select(
            F.posexplode(F.array("from_search", "to_search")).alias("arrives", "search")
        )
        .groupBy("search")
        .agg(
            F.sum("arrives").alias("in_degree"),
            F.sum(1 - F.col("arrives")).alias("out_degree"),
        )
    )
    uniform_prob = F.lit(1 / max(terms.count(), 1))
    teleport_prob = F.when(F.col("out_degree") == 0, 1.0).otherwise(1 - damping)

    edges = _build_edges(
        links, "from_search", "to_search", F.col("transition_share") * damping
    ).union(_build_edges(terms, F.lit(_POOL), "search", uniform_prob))
    teleport_edges = (
        edges.join(
            terms.select(F.col("search").alias("target"), "out_degree"), "target"
        )
        .groupBy("source")
        .agg(F.lit(_POOL), F.sum(F.col("weight") * teleport_prob))
    )
    initial_scores = terms.select("search", uniform_prob).union(
        terms.agg(F.lit(_POOL), F.avg(teleport_prob))
    )
    scores = propagate(
        edges.union(teleport_edges), initial_scores.toDF("node", "value"), steps
    )
    return scores.toDF("search", "score").join(terms, "search")


def term_purchase_probability(
    sessions: DataFrame, steps: int = 20, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Estimate the probability of reaching a purchase from each term within `steps` transitions.

    Journeys are modeled as a Markov chain over terms, with purchase and exit as absorbing states.
    """

    def build_transition(term: Column, next_term: Column) -> Column:
        outcome = F.when(declared_revenue_micros() > 0, _BOUGHT).otherwise(_LEFT)
        return F.struct(
            term.alias("search"), F.coalesce(next_term, outcome).alias("next")
        )

    valid_terms = F.array_remove(journey(tracking), "")
    counts = materialize(
        sessions.select(F.inline(map_with_next(valid_terms, build_transition)))
        .groupBy("search", "next")
        .count()
    )
    purchases = F.sum(F.when(F.col("next") == _BOUGHT, F.col("count")).otherwise(0))
    terms = counts.groupBy("search").agg(
        F.sum("count").alias("occurrences"),
        (purchases / F.sum("count")).alias("direct_probability"),
    )

    # Reverse the edges to propagate probability from the purchase state back to the terms.
    transitions = join_aggregate(
        counts.filter(F.col("next") != _LEFT), terms, ["search"]
    )
    purchase_node = sessions.sparkSession.sql(
        "VALUES (:node, 1D) AS t(node, value)", {"node": _BOUGHT}
    )
    edges = _build_edges(
        transitions, "next", "search", F.col("count") / F.col("occurrences")
    ).union(_build_edges(purchase_node, "node", "node", F.col("value")))
    absorption_probs = propagate(edges, purchase_node, steps).toDF("search", "reached")
    probability = F.least(F.coalesce("reached", F.lit(0.0)), F.lit(1.0))
    return terms.join(absorption_probs, "search", "left").select(
        *terms.columns, probability.alias("purchase_probability")
    )
