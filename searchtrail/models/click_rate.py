"""Predict click probability per impression for offline ranking evaluation and reranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.analytics.results import impression_counts
from searchtrail.workspace import materialize

# Prior strength by factor key: the expected clicks at which observed data gets half the weight.
FACTOR_PRIORS = {
    ("position",): 5.0,
    ("search",): 20.0,
    ("sku",): 5.0,
    ("search", "sku"): 5.0,
}

# Clipping bounds, since a product of factors may not be a valid probability.
_LOWEST, _HIGHEST = 1e-6, 0.99


class ClickModel:
    """A base click-through rate multiplied by position, term, product and term-product factors.

    Each factor is the ratio of observed clicks to those expected from the preceding factors,
    smoothed towards 1. Unseen keys default to 1. Factors are stored as Parquet tables under
    `folder`, so the model scales with the catalogue and scoring uses joins.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @classmethod
    def fit(cls, impressions: DataFrame, folder: str) -> ClickModel:
        """Fit on `impressions` and save to `folder`, which must not already contain a model."""
        model = cls(impressions.sparkSession, folder)
        counts = materialize(impression_counts(impressions))
        clicks, num_impressions = (
            F.zeroifnull(F.sum(name)) for name in ("clicks", "impressions")
        )
        expected_clicks = F.sum(F.col("impressions") * F.col("probability"))
        counts.agg(
            ((clicks + 1) / (num_impressions + 2)).alias("factor")
        ).write.parquet(model._path(()))

        scored = model._with_base_rate(counts)
        for key, prior in FACTOR_PRIORS.items():
            factor = ((clicks + prior) / (expected_clicks + prior)).alias("factor")
            scored.groupBy(*key).agg(factor).write.parquet(model._path(key))
            scored = model._apply(scored, key)
        return model

    def score(self, impressions: DataFrame) -> DataFrame:
        """Add the predicted click `probability`. Requires `search`, `sku` and `position`."""
        scored = self._with_base_rate(impressions)
        for key in FACTOR_PRIORS:
            scored = self._apply(scored, key)
        clipped = F.greatest(F.lit(_LOWEST), F.least("probability", F.lit(_HIGHEST)))
        return scored.select(*impressions.columns, clipped.alias("probability"))

    def _path(self, key: tuple[str, ...]) -> str:
        return f"{self.folder}/{'_'.join(key) or 'base'}"

    def _factors(self, key: tuple[str, ...]) -> DataFrame:
        schema = "search string, sku string, position bigint, factor double"
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(key))
            .select(*key, "factor")
        )

    def _with_base_rate(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", F.lit(self._factors(()).first().factor))

    def _apply(self, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
        adjusted = F.col("probability") * F.coalesce("factor", F.lit(1.0))
        joined = df.join(self._factors(key), list(key), "left")
        return joined.withColumn("probability", adjusted).drop("factor")
