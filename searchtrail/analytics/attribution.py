"""Breakdowns of the report's attributed revenue, and stricter search attribution models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import count_where, let, map_runs, total
from searchtrail.functions.hits import all_clicked_skus, has_action
from searchtrail.functions.money import sum_in_units
from searchtrail.functions.purchases import (
    bought_lines,
    bought_products,
    parent_sku,
    spending,
)
from searchtrail.functions.segments import segment_outcomes, served_pages, term_records
from searchtrail.operators.enrich import filter_valid_dates
from searchtrail.workspace import materialize


def _filter_purchase_sessions(sessions: DataFrame, tracking: Tracking) -> DataFrame:
    return sessions.filter(
        F.exists("hits", lambda hit: has_action(hit, tracking.purchase_action))
    )


def _clicked_pairs(tracking: Tracking) -> Column:
    """Return the session's distinct `(search, sku)` pairs of search term and clicked product."""

    def build_pairs(record: Column) -> Column:
        return F.transform(
            record.clicked_skus,
            lambda sku: F.struct(record.search.alias("search"), sku.alias("sku")),
        )

    return F.flatten(F.transform(term_records(tracking), build_pairs))


def term_product_revenue(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Break down the report's attributed revenue by search term and clicked product."""

    def enrich_pairs(revenue_by_sku: Column) -> Column:
        def add_purchase_fields(pair: Column) -> Column:
            is_purchased = F.map_contains_key(revenue_by_sku, pair.sku)
            micros = F.try_element_at(revenue_by_sku, pair.sku)
            return pair.withField("bought", is_purchased).withField("micros", micros)

        return F.transform(_clicked_pairs(tracking), add_purchase_fields)

    return (
        sessions.select(F.inline(let(spending(tracking), enrich_pairs)))
        .groupBy("search", "sku")
        .agg(
            F.count("*").alias("click_sessions"),
            F.count_if("bought").alias("buying_sessions"),
            sum_in_units("micros").alias("net_revenue"),
        )
    )


def attribution_audit(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Compare actual and reported purchase line revenue by date and attribution treatment.

    An attributed line is `credited_once`, or `credited_repeatedly` if clicked under several terms.
    A clicked but unattributed line is `missed_not_first` if its product was not first in the hit,
    or `missed_variant` if the click was on a size variant. Other lines are `no_parent` (no parent
    SKU) or `not_clicked`.
    """
    sku, term_count = F.col("sku"), F.col("terms")
    treatment = (
        F.when(term_count > 1, "credited_repeatedly")
        .when(term_count == 1, "credited_once")
        .when(F.array_contains("chosen", sku), "missed_not_first")
        .when(
            F.exists("chosen", lambda clicked: parent_sku(clicked) == sku),
            "missed_variant",
        )
        .when(sku.isNull(), "no_parent")
        .otherwise("not_clicked")
    )
    click_columns = {
        "credited": _clicked_pairs(tracking).sku,
        "chosen": all_clicked_skus(F.flatten(served_pages(tracking).pages)),
    }
    return (
        _filter_purchase_sessions(sessions, tracking)
        .withColumns(click_columns)
        .select("date", *click_columns, F.inline(bought_lines(tracking)))
        .withColumn(
            "terms", count_where("credited", lambda credited_sku: credited_sku == sku)
        )
        .groupBy("date", treatment.alias("treatment"))
        .agg(
            F.count("*").alias("line_count"),
            sum_in_units("micros").alias("revenue"),
            sum_in_units(F.when(term_count > 0, term_count * F.col("micros"))).alias(
                "reported_revenue"
            ),
        )
    )


def last_click_attribution(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Attribute each purchase line to the search with the latest prior click on its product.

    Lines with no prior click get a null `search`, so the totals cover all purchase lines.
    """

    def build_event(
        source: Column, search: Column | None, micros: Column | None
    ) -> Column:
        return F.struct(
            source.sku.alias("sku"),
            source.hit_number.alias("hit_number"),
            F.lit(search).cast("string").alias("search"),
            F.lit(micros).cast("double").alias("micros"),
        )

    def build_clicks(outcome: Column) -> Column:
        valid_clicks = F.filter(
            outcome.clicks, lambda click: click.hit_number.isNotNull()
        )
        return F.transform(
            valid_clicks, lambda click: build_event(click, outcome.search, None)
        )

    # Events sort by SKU and hit number, with purchase lines before clicks on the same hit, so each
    # click is followed by exactly the lines attributed to it.
    events = F.concat(
        F.transform(
            bought_lines(tracking), lambda line: build_event(line, None, line.micros)
        ),
        F.coalesce(
            F.flatten(F.transform(segment_outcomes(tracking), build_clicks)), F.array()
        ),
    )
    attributions = map_runs(
        F.sort_array(events),
        lambda current, previous: current.search.isNotNull()
        | ~current.sku.eqNullSafe(previous.sku),
        lambda run: F.struct(
            run[0].search.alias("search"),
            count_where(run, lambda event: event.search.isNull()).alias("lines"),
            total(run.micros).alias("micros"),
        ),
    )
    return (
        _filter_purchase_sessions(sessions, tracking)
        .select("date", F.inline(attributions))
        .filter(F.col("lines") > 0)
        .groupBy("date", "search")
        .agg(
            F.sum("lines").alias("line_count"), sum_in_units("micros").alias("revenue")
        )
    )


def _clicks_and_purchases(sessions: DataFrame, tracking: Tracking) -> DataFrame:
    """Aggregate by visitor, product and day into one row per clicked term and one for purchases."""
    null_term = F.lit(None).cast("string")
    null_amount = F.lit(None).cast("double")
    clicks = F.transform(
        _clicked_pairs(tracking), lambda pair: pair.withField("micros", null_amount)
    )
    purchases = F.transform(
        F.filter(bought_products(tracking), lambda p: p.micros.isNotNull()),
        lambda p: F.struct(
            null_term.alias("search"), p.sku.alias("sku"), p.micros.alias("micros")
        ),
    )
    events = F.concat(F.coalesce(clicks, F.array()), purchases)
    return (
        filter_valid_dates(sessions.filter(F.col("fullvisitorid").isNotNull()))
        .select("fullvisitorid", "day", F.inline(events))
        .filter(F.col("sku").isNotNull())
        .groupBy("fullvisitorid", "sku", "day", "search")
        .agg(F.count("micros").alias("purchases"), F.sum("micros").alias("micros"))
    )


def cross_session_attribution(
    sessions: DataFrame, lookback_days: int = 7, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Attribute purchases to the visitor's searches in any session within `lookback_days`.

    Revenue is split equally among the terms under which the product was clicked on its most recent
    click day. A window over one row per visitor, product and day finds that day, which avoids a
    many-to-many join between clicks and purchases.
    """
    events = materialize(_clicks_and_purchases(sessions, tracking))
    partition_keys = ["fullvisitorid", "sku"]
    daily_totals = events.groupBy(*partition_keys, "day").agg(
        F.count("search").alias("terms"),
        F.sum("purchases").alias("purchases"),
        F.sum("micros").alias("micros"),
    )
    last_touch = F.last(
        F.when(F.col("terms") > 0, F.struct("day", "terms")), ignorenulls=True
    )
    attributed = (
        daily_totals.withColumn(
            "touch", last_touch.over(Window.partitionBy(*partition_keys).orderBy("day"))
        )
        .withColumn("lag_days", F.datediff("day", "touch.day").cast("long"))
        .filter((F.col("purchases") > 0) & (F.col("lag_days") <= lookback_days))
        .withColumns(
            {"day": F.col("touch.day"), "share": F.col("micros") / F.col("touch.terms")}
        )
    )
    touchpoints = events.filter(F.col("search").isNotNull()).select(
        *partition_keys, "day", "search"
    )
    return (
        attributed.join(touchpoints, [*partition_keys, "day"])
        .groupBy("search", "lag_days")
        .agg(
            F.sum("purchases").alias("purchases"),
            sum_in_units("share").alias("revenue"),
        )
    )
