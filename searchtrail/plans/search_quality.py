"""Search quality queries: results pages, query reformulations, suggestions and related terms."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.analytics import baskets, journeys, results, similarity, suggestions
from searchtrail.operators.searches import search_hits
from searchtrail.plans import shop
from searchtrail.schemas import CLICK_FIELDS, SEARCH_FIELDS, VISIT_KEY


def zero_result_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms whose results pages show no products."""
    return results.zero_result_terms(shop.searches(spark, folder))


def zero_result_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a redirect term for each zero-result term."""
    return results.zero_result_redirects(
        shop.load_eligible_sessions(spark, folder, CLICK_FIELDS)
    )


def result_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search's product impressions with their position and click flag."""
    impressions = results.result_impressions(shop.searches(spark, folder))
    return impressions.select(
        *VISIT_KEY, "segment", "search", "sku", "position", "clicked"
    )


def term_product_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and expected clicks per term and product."""
    return results.term_product_relevance(result_impressions(spark, folder))


def term_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the ranking quality of each term's results."""
    return results.term_ranking_quality(shop.searches(spark, folder))


def results_parameter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sort, filter and pagination parameters used on results pages."""
    return results.results_parameter_usage(
        search_hits(shop.load_eligible_sessions(spark, folder, CLICK_FIELDS))
    )


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that visitors search for next after each term."""
    return journeys.query_reformulations(
        shop.load_eligible_sessions(spark, folder, CLICK_FIELDS)
    )


def term_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank terms by PageRank over the query reformulation graph."""
    return journeys.term_pagerank(query_reformulations(spark, folder))


def term_purchase_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a search journey through each term ends in a purchase."""
    return journeys.term_purchase_probability(
        shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS)
    )


def frequent_term_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of terms that frequently co-occur in a session."""
    return baskets.frequent_term_sets(
        shop.load_eligible_sessions(spark, folder, SEARCH_FIELDS)
    )


def spelling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Map rare terms to a much more frequent term one edit away."""
    return suggestions.spelling_corrections(shop.demand_records(spark, folder))


def term_autocomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five autocomplete suggestions for each prefix."""
    return suggestions.term_autocomplete(shop.click_records(spark, folder))


def term_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster terms by their clicked products."""
    return suggestions.term_clusters(shop.click_records(spark, folder))


def approx_similar_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of terms with near-identical spelling."""
    return similarity.approx_similar_terms(shop.demand_records(spark, folder))
