"""Position-based click model (Craswell et al., 2008), fitted by expectation maximisation (EM).

A result is clicked if its position is examined and its product is attractive for the term.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.analytics.results import impression_counts
from searchtrail.functions.arrays import total
from searchtrail.functions.reuse import built_once
from searchtrail.workspace import materialize

_INITIAL_PROBABILITY = 0.5


def _expected_count(cell: Column, factor_prob: Column, other_prob: Column) -> Column:
    """Return the expected number of a cell's impressions where a latent factor is true (E-step)."""
    non_clicks = cell.impressions - cell.clicks
    expected_unclicked = (
        non_clicks * factor_prob * (1 - other_prob) / (1 - factor_prob * other_prob)
    )
    return cell.clicks + F.when(non_clicks > 0, expected_unclicked).otherwise(0.0)


@built_once
def _estimate_attractiveness() -> Column:
    """Estimate a pair's attractiveness with one EM update per examination vector in `history`."""

    def update(attractiveness: Column, examination: Column) -> Column:
        def estimate_count(cell: Column) -> Column:
            return _expected_count(
                cell,
                attractiveness,
                _examination_at_position(examination, cell.position),
            )

        return total(F.transform("cells", estimate_count)) / F.col("shown")

    return F.aggregate("history", F.lit(_INITIAL_PROBABILITY), update)


def _examination_at_position(examination: Column, position: Column) -> Column:
    return F.coalesce(
        F.get(examination, position.cast("int")), F.lit(_INITIAL_PROBABILITY)
    )


def _to_array_literal(vectors: list[list[float]]) -> Column:
    return F.from_json(F.lit(json.dumps(vectors)), "array<array<double>>")


def _aggregate_pairs(impressions: DataFrame) -> DataFrame:
    cell = F.struct("position", "impressions", "clicks")
    return (
        impression_counts(impressions)
        .groupBy("search", "sku")
        .agg(
            F.sort_array(F.collect_list(cell)).alias("cells"),
            F.sum("impressions").alias("shown"),
        )
    )


def _with_estimates(pairs: DataFrame, history: list[list[float]]) -> DataFrame:
    return (
        pairs.withColumn("history", _to_array_literal(history[:-1]))
        .withColumn("attractiveness", _estimate_attractiveness())
        .withColumn("cell", F.explode("cells"))
        .withColumn(
            "examination",
            _examination_at_position(
                _to_array_literal(history[-1:])[0], F.col("cell.position")
            ),
        )
    )


def _fit_examination_history(pairs: DataFrame, iterations: int) -> list[list[float]]:
    """Return examination probabilities by position, initially and after each EM iteration."""
    patterns = materialize(
        pairs.groupBy("cells", "shown").agg(F.count("*").alias("pairs"))
    )
    cell = F.col("cell")
    examined_count = _expected_count(
        cell, F.col("examination"), F.col("attractiveness")
    )
    rate = F.sum(F.col("pairs") * examined_count) / F.sum(
        F.col("pairs") * cell.impressions
    )
    history = [[]]
    for _ in range(iterations):
        rates = dict(
            _with_estimates(patterns, history)
            .groupBy(cell.position)
            .agg(rate)
            .collect()
        )
        history.append(
            [
                rates.get(position, _INITIAL_PROBABILITY)
                for position in range(max(rates, default=0) + 1)
            ]
        )
    return history


def fit_examination(
    impressions: DataFrame, iterations: int = 10
) -> Callable[[Column], Column]:
    """Fit the model and return a function mapping position to examination probability.

    Unseen positions default to 0.5.
    """
    vector = _to_array_literal(
        _fit_examination_history(_aggregate_pairs(impressions), iterations)[-1:]
    )[0]
    return lambda position: _examination_at_position(vector, position)


def position_bias_model(impressions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the fitted `attractiveness` and `examination` per term, product and position.

    A term-product pair's attractiveness depends only on its own counts and the examination
    probabilities, so pairs are aggregated once and never reshuffled, and pairs with identical
    counts are fitted together. Only the examination vector is exchanged between the driver and
    executors; its length is that of the longest product list on a single page.
    """
    pairs = materialize(_aggregate_pairs(impressions))
    return _with_estimates(pairs, _fit_examination_history(pairs, iterations)).select(
        "search",
        "sku",
        "cell.position",
        "cell.impressions",
        "attractiveness",
        "examination",
    )
