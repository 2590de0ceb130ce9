"""Search result analyses: zero-result searches, impressions and ranking quality.

Functions that take `searches` expect the output of `operators.searches.extract_search_segments`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import any_where, map_with_next, total
from searchtrail.functions.hits import (
    all_clicked_skus,
    credited_sku,
    has_click,
    shows_products,
)
from searchtrail.functions.segments import served_pages
from searchtrail.functions.urls import is_results_page, refinements
from searchtrail.workspace import broadcast_if_small, materialize


def _is_results_page_hit(hit: Column) -> Column:
    return is_results_page(F.col("phrase"), hit.page.pagePath)


def _has_zero_results(pages: Column) -> Column:
    return (F.size(pages) > 0) & ~any_where(
        pages, lambda hit: shows_products(hit.product)
    )


def zero_result_terms(searches: DataFrame) -> DataFrame:
    """Return the terms with zero-result searches and how often users exited on those pages.

    A search is served if it reached a results page, and empty if none of those pages had a product.
    These terms indicate catalog gaps or missing synonyms.
    """
    outcomes = searches.withColumn(
        "pages", F.filter("hits", _is_results_page_hit)
    ).select(
        "search",
        (F.size("pages") > 0).alias("served"),
        _has_zero_results(F.col("pages")).alias("empty"),
        any_where("pages", lambda hit: hit.hitNumber == F.col("last_hit")).alias(
            "exited"
        ),
    )
    return (
        outcomes.groupBy("search")
        .agg(
            F.count("*").alias("searches"),
            F.count_if("served").alias("served_searches"),
            F.count_if("empty").alias("empty_searches"),
            F.count_if(F.col("empty") & F.col("exited")).alias("empty_exits"),
        )
        .filter(F.col("empty_searches") > 0)
        .withColumn("empty_rate", F.col("empty_searches") / F.col("served_searches"))
    )


def zero_result_redirects(
    sessions: DataFrame,
    min_empty_rate: float = 0.8,
    tracking: Tracking = DEFAULT_TRACKING,
) -> DataFrame:
    """Suggest a `redirect` per zero-result term: the reformulation that most often got a click.

    A term qualifies if its `empty_rate`, the fraction of its served searches with no products, is
    at least `min_empty_rate`. `rescues` (successful reformulations) and their distinct `visitors`
    measure the rule's support. `rescue_share` is the rule's fraction of all rescues for the term.
    """

    def build_outcome(current: Column, retry: Column) -> Column:
        clicked = any_where(
            retry.pages, lambda hit: credited_sku(hit.product).isNotNull()
        )
        return F.struct(
            current.search.alias("search"),
            (F.size(current.pages) > 0).alias("served"),
            _has_zero_results(current.pages).alias("empty"),
            F.when(clicked & (retry.search != current.search), retry.search).alias(
                "rewrite"
            ),
        )

    valid_searches = F.filter(
        served_pages(tracking), lambda search: search.search != ""
    )
    has_redirect = F.col("redirect").isNotNull()
    rule = F.struct(-F.col("searches"), "redirect", "searches", "visitors")
    return (
        sessions.select(
            "fullvisitorid", F.inline(map_with_next(valid_searches, build_outcome))
        )
        .filter("served")
        .withColumn("redirect", F.when(F.col("empty"), F.col("rewrite")))
        .groupBy("search", "redirect")
        .agg(
            F.count("*").alias("searches"),
            F.count_if("empty").alias("empty"),
            F.count_distinct(F.when(has_redirect, F.col("fullvisitorid"))).alias(
                "visitors"
            ),
        )
        .groupBy("search")
        .agg(
            F.min(F.when(has_redirect, rule)).alias("rule"),
            F.sum(F.when(has_redirect, F.col("searches"))).alias("all_rescues"),
            (F.sum("empty") / F.sum("searches")).alias("empty_rate"),
        )
        .filter(F.col("rule").isNotNull() & (F.col("empty_rate") >= min_empty_rate))
        .select(
            "search",
            "rule.redirect",
            F.col("rule.searches").alias("rescues"),
            (F.col("rule.searches") / F.col("all_rescues")).alias("rescue_share"),
            "rule.visitors",
            "empty_rate",
        )
    )


def result_listings(searches: DataFrame) -> DataFrame:
    """Return one row per search with results: its ranked (`shown`) and clicked (`chosen`) SKUs.

    The listing is the first results page hit with products and no click. Unlike in the report, a
    click is attributed to the exact product clicked, on any results page of the search.
    """

    def extract_listing(hit: Column, index: Column) -> Column:
        is_listing = (
            shows_products(hit.product)
            & ~has_click(hit.product)
            & _is_results_page_hit(hit)
        )
        return F.when(
            is_listing,
            F.struct(hit.hitNumber, index, hit.product.productSku.alias("skus")),
        )

    listings = F.sort_array(
        F.array_compact(F.zip_with("hits", "indexes", extract_listing))
    )
    clicks = F.filter(
        "hits", lambda hit: has_click(hit.product) & _is_results_page_hit(hit)
    )
    return (
        searches.withColumn("chosen", all_clicked_skus(clicks))
        .withColumn("shown", F.explode(F.slice(listings, 1, 1).skus))
        .drop("hits", "indexes")
    )


def result_impressions(searches: DataFrame) -> DataFrame:
    """Return one row per search and listed `sku`, with its first `position` and `clicked` flag."""
    sku = F.col("sku")
    return (
        result_listings(searches)
        .withColumn("sku", F.explode(F.array_distinct("shown")))
        .filter(sku != "")
        .withColumn("position", F.array_position("shown", sku))
        .withColumn("clicked", F.array_position("chosen", sku) > 0)
        .drop("shown", "chosen")
    )


def impression_counts(impressions: DataFrame) -> DataFrame:
    """Count `impressions` and `clicks` per term, product and position."""
    return impressions.groupBy("search", "sku", "position").agg(
        F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks")
    )


def term_product_relevance(impressions: DataFrame) -> DataFrame:
    """Compute `relevance` as clicks over expected clicks (COEC) for each term and product.

    Expected clicks use each position's click-through rate across all terms. A `relevance` above 1
    means the product gets more clicks than its position predicts and should rank higher.
    """
    counts = materialize(impression_counts(impressions))
    weight = F.col("impressions")
    position_ctr = counts.groupBy("position").agg(
        (F.sum("clicks") / F.sum(weight)).alias("rate")
    )
    return (
        counts.join(broadcast_if_small(position_ctr), "position")
        .groupBy("search", "sku")
        .agg(
            F.sum(weight).alias("impressions"),
            F.sum("clicks").alias("click_count"),
            (F.sum(weight * F.col("position")) / F.sum(weight)).alias("mean_position"),
            F.sum(weight * F.col("rate")).alias("expected_clicks"),
        )
        .withColumn("relevance", F.try_divide("click_count", "expected_clicks"))
    )


def term_ranking_quality(searches: DataFrame) -> DataFrame:
    """Compute click-based mean reciprocal rank (MRR) and NDCG for each term.

    Both are 1 when users click the top results. A listing with no clicks scores 0.
    """

    def compute_dcg(positions: Column) -> Column:
        return total(F.transform(positions, lambda position: 1 / F.log2(position + 1)))

    clicked_skus = F.array_remove(
        F.array_compact(F.array_intersect("chosen", "shown")), ""
    )
    listings = result_listings(searches).withColumn(
        "positions",
        F.transform(clicked_skus, lambda sku: F.array_position("shown", sku)),
    )
    positions = F.col("positions")
    has_clicks = F.size(positions) > 0
    ideal_positions = F.sequence(F.lit(1), F.size(positions))
    return listings.groupBy("search").agg(
        F.count("*").alias("listings"),
        F.count_if(has_clicks).alias("clicked_listings"),
        F.avg(F.when(has_clicks, 1 / F.array_min(positions)).otherwise(0)).alias("mrr"),
        F.avg(
            F.when(
                has_clicks, compute_dcg(positions) / compute_dcg(ideal_positions)
            ).otherwise(0)
        ).alias("ndcg"),
    )


def results_parameter_usage(search_hits: DataFrame) -> DataFrame:
    """Count results page hits, clicks and terms by sort, filter and pagination parameter."""
    return (
        search_hits.filter("on_results")
        .select("search", "sku_clicked", F.inline(refinements(F.col("page_path"))))
        .groupBy("param_name", "param_value")
        .agg(
            F.count("*").alias("hit_count"),
            F.count("sku_clicked").alias("click_hits"),
            F.count_distinct("search").alias("terms"),
        )
    )
