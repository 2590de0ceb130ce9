"""Queries that fit a model. Predictive queries hold out the last week and score it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.analytics import reranking
from searchtrail.analytics.results import result_listings
from searchtrail.days import day_key
from searchtrail.models import (
    embeddings,
    forecast,
    position_bias,
    recommendations,
    segmentation,
)
from searchtrail.models.click_rate import ClickModel
from searchtrail.models.propensity import PropensityModel
from searchtrail.operators.enrich import filter_valid_dates
from searchtrail.plans import search_quality, shop
from searchtrail.schemas import CLICK_FIELDS, VISIT_KEY
from searchtrail.workspace import scratch_folder


def _holdout_start_date(spark: SparkSession) -> date:
    """Return the first date excluded from training."""
    return shop.today(spark) - timedelta(days=7)


def _split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid_df = filter_valid_dates(df).drop("day")
    is_training = F.col("date") < day_key(_holdout_start_date(df.sparkSession))
    return valid_df.filter(is_training), valid_df.filter(~is_training)


def position_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's attractiveness per term, corrected for position bias."""
    return position_bias.position_bias_model(
        search_quality.result_impressions(spark, folder)
    )


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the purchase probability of last week's sessions."""
    sessions = shop.load_eligible_sessions(
        spark, folder, {"action_type", "eventCategory", "isClick"}
    )
    training, holdout = _split_train_holdout(sessions)
    model = PropensityModel.fit(training, scratch_folder(spark))
    return model.score(holdout).select(*VISIT_KEY, "converted", "probability")


def result_click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the click probability of last week's impressions."""
    training, holdout = _split_train_holdout(
        search_quality.result_impressions(spark, folder)
    )
    return ClickModel.fit(training, scratch_folder(spark)).score(holdout)


def evaluate_reranking(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate last week's clicks if results had been reranked by historical clicks."""
    training, _ = _split_train_holdout(search_quality.result_impressions(spark, folder))
    _, listings = _split_train_holdout(result_listings(shop.searches(spark, folder)))
    examination_probs = position_bias.fit_examination(training)
    return reranking.evaluate_reranking(
        listings, reranking.click_scores(training), examination_probs
    )


def term_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten additional products per term, excluding last week from training."""
    training, _ = _split_train_holdout(shop.click_records(spark, folder))
    return recommendations.term_product_recommendations(training)


def visitor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster visitors into five behavioural segments."""
    profiles = segmentation.visitor_profiles(
        shop.load_eligible_sessions(spark, folder, CLICK_FIELDS)
    )
    return segmentation.visitor_segments(profiles)


def term_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual demand per term for last week."""
    return forecast.term_demand_forecast(
        shop.demand_records(spark, folder), _holdout_start_date(spark)
    )


def term_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's embedding and nearest neighbours."""
    return embeddings.term_embeddings(
        shop.load_eligible_sessions(spark, folder, CLICK_FIELDS)
    )
