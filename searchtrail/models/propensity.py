"""Predict session purchase propensity from pre-checkout behaviour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import count_where, length, total
from searchtrail.functions.hits import has_action, has_click, is_search
from searchtrail.functions.money import declared_revenue_micros
from searchtrail.schemas import VISIT_KEY
from searchtrail.workspace import materialize


def _with_features_and_label(sessions: DataFrame, tracking: Tracking) -> DataFrame:
    """Add the `converted` label and `features`.

    Checkout and purchase hits are excluded from the features to prevent target leakage.
    """

    def is_browsing(hit: Column) -> Column:
        is_checkout = has_action(hit, tracking.checkout_action)
        return ~is_checkout & ~has_action(hit, tracking.purchase_action)

    counts = F.array(
        length("browsing"),
        count_where("browsing", lambda hit: is_search(hit, tracking)),
        count_where("browsing", lambda hit: has_click(hit.product)),
        count_where("browsing", lambda hit: has_action(hit, tracking.cart_action)),
    )
    indicators_and_log_counts = F.transform(
        counts, lambda n: F.array(F.signum(n), F.log1p(n))
    )
    return (
        sessions.withColumn("browsing", F.filter("hits", is_browsing))
        .withColumn("features", F.flatten(indicators_and_log_counts))
        .withColumn(
            "converted", F.coalesce(declared_revenue_micros() > 0, F.lit(False))
        )
        .drop("browsing")
    )


class PropensityModel:
    """Logistic regression on a session's hit, search, click and add-to-cart counts.

    Coefficients are stored as one Parquet row in `folder`, and scoring uses a column expression.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tracking: Tracking = DEFAULT_TRACKING
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tracking = tracking

    @classmethod
    def fit(
        cls, sessions: DataFrame, folder: str, tracking: Tracking = DEFAULT_TRACKING
    ) -> PropensityModel:
        """Fit on `sessions` and save the model to `folder`, which must not already exist.

        Identical examples are aggregated and weighted by their distinct visit count, so the solver
        iterates over few rows and duplicate sessions add no weight. Unless both classes are
        present, the model falls back to the smoothed conversion rate.
        """
        examples = materialize(
            _with_features_and_label(sessions, tracking)
            .groupBy("features", F.col("converted").cast("double").alias("label"))
            .agg(F.approx_count_distinct(F.xxhash64(*VISIT_KEY)).alias("weight"))
        )
        class_counts = dict(examples.groupBy("label").sum("weight").collect())
        if len(class_counts) == 2:
            estimator = LogisticRegression(
                weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
            )
            model = estimator.fit(
                examples.withColumn("features", array_to_vector("features"))
            )
            intercept = F.lit(model.intercept)
            weights = model.coefficients.toArray().tolist()
        else:
            odds = (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
            intercept, weights = F.log(F.lit(odds)), []

        spark = sessions.sparkSession
        params = intercept.alias("intercept"), F.lit(weights).cast(
            "array<double>"
        ).alias("weights")
        spark.range(1, numPartitions=1).select(*params).write.parquet(folder)
        return cls(spark, folder, tracking)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add the `converted` label and predicted conversion `probability` to each session."""
        intercept, weights = self.spark.read.parquet(self.folder).first()
        terms = F.zip_with(
            "features", F.lit(weights).cast("array<double>"), lambda x, w: x * w
        )
        logit = intercept + F.zeroifnull(total(terms))
        examples = _with_features_and_label(sessions, self.tracking)
        return examples.withColumn("probability", 1 / (1 + F.exp(-logit))).drop(
            "features"
        )
