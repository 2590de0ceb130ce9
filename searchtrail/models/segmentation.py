"""Cluster visitors by session, search, click and revenue features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import count_where, length, total
from searchtrail.functions.money import declared_revenue_micros, sum_in_units
from searchtrail.functions.segments import term_records
from searchtrail.workspace import materialize

PROFILE_FEATURES = ("sessions", "records", "clicked", "revenue")

Centres = list[list[float]]


def visitor_profiles(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Aggregate sessions, term records, records with clicks and revenue per non-null visitor ID."""
    return (
        sessions.filter(F.col("fullvisitorid").isNotNull())
        .withColumn("clicks", term_records(tracking).clicked_skus)
        .groupBy("fullvisitorid")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(length("clicks")).alias("records"),
            F.sum(count_where("clicks", lambda skus: F.size(skus) > 0)).alias(
                "clicked"
            ),
            F.zeroifnull(sum_in_units(declared_revenue_micros())).alias("revenue"),
        )
    )


def _nearest_centre(centres: Centres) -> Column:
    """Return the squared `distance` and `segment` ID of the cluster centre nearest to `point`."""

    def build_candidate(centre: Column, index: Column) -> Column:
        distance = total(F.zip_with("point", centre, lambda a, b: (a - b) * (a - b)))
        return F.struct(distance.alias("distance"), index.cast("long").alias("segment"))

    return F.array_min(
        F.transform(F.lit(centres).cast("array<array<double>>"), build_candidate)
    )


def _fit_centres(points: DataFrame, num_clusters: int, seed: int) -> Centres:
    """Fit weighted k-means, ensuring no cluster is empty if there are enough points."""
    sample_points = [row.point for row in points.take(num_clusters + 1)]
    if len(sample_points) <= num_clusters:
        return sample_points
    estimator = KMeans(
        k=num_clusters, weightCol="weight", seed=seed, maxIter=50, tol=1e-3
    )
    model = estimator.fit(points.withColumn("features", array_to_vector("point")))
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        assigned_segments = (
            points.select(_nearest_centre(centres).segment).distinct().collect()
        )
        centres = [centres[segment] for (segment,) in assigned_segments]
        if len(centres) == num_clusters:
            return centres
        centres.append(
            points.agg(F.max_by("point", _nearest_centre(centres).distance)).first()[0]
        )


def visitor_segments(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each visitor a `segment` using k-means on log-transformed profile features.

    Visitors with identical profiles are fitted as one weighted point. Segments are numbered in
    ascending order of revenue.
    """
    point = F.array(*[F.log1p(F.greatest(name, F.lit(0))) for name in PROFILE_FEATURES])
    features_df = materialize(profiles).withColumn("point", point)
    points = materialize(features_df.groupBy("point").agg(F.count("*").alias("weight")))
    centres = sorted(
        _fit_centres(points, num_clusters, seed), key=lambda centre: centre[::-1]
    )
    return features_df.withColumn("segment", _nearest_centre(centres).segment).drop(
        "point"
    )
