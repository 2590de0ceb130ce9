"""Visitor search metrics: daily dashboard, funnel, conversion lift and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import length, let
from searchtrail.functions.dates import week_start
from searchtrail.functions.hits import has_action
from searchtrail.functions.segments import segment_outcomes
from searchtrail.operators.enrich import filter_valid_dates


def daily_search_dashboard(visitor_days: DataFrame) -> DataFrame:
    """Compute search usage, conversion, click-through, exits and revenue per date.

    Takes the output of `visitor_day_kpis`, or stored reports after `flatten_report`.
    """
    searchers = F.count("search_flg")
    searching_buyers = F.count("u_search_conversion")
    return visitor_days.groupBy("date").agg(
        F.count("*").alias("visitors"),
        searchers.alias("searchers"),
        F.count("u_conversion").alias("buyers"),
        searching_buyers.alias("searching_buyers"),
        F.sum("user_revenue").alias("revenue"),
        F.sum("search_rvn").alias("search_revenue"),
        F.sum("net_search_rvn").alias("net_search_revenue"),
        (searchers / F.count("*")).alias("search_usage"),
        F.try_divide(searching_buyers, searchers).alias("search_conversion"),
        (F.sum("clicks") / F.sum("freq")).alias("click_rate"),
        (F.coalesce(F.sum("bounce"), F.lit(0)) / F.sum("freq")).alias("exit_rate"),
    )


def search_funnel(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Count sessions per date at each funnel stage: search, result click, cart and purchase.

    Stages must occur in order, but need not involve the same product.
    """

    def first_hit_after(start: Column, action: str) -> Column:
        def later_hits(hit_number: Column) -> Column:
            return F.filter(
                "hits",
                lambda hit: (hit.hitNumber > hit_number) & has_action(hit, action),
            )

        return let(
            start, lambda n: F.when(n.isNotNull(), F.array_min(later_hits(n).hitNumber))
        )

    clicks = F.flatten("outcomes.clicks")
    first_cart = first_hit_after(F.array_min(clicks.hit_number), tracking.cart_action)
    return (
        sessions.withColumn("outcomes", segment_outcomes(tracking))
        .withColumn("first_cart", first_cart)
        .groupBy("date")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(length("outcomes") > 0).alias("searched"),
            F.count_if(length(clicks) > 0).alias("clicked"),
            F.count("first_cart").alias("carted"),
            F.count(
                first_hit_after(F.col("first_cart"), tracking.purchase_action)
            ).alias("purchased"),
        )
    )


def searcher_conversion_lift(visitor_days: DataFrame) -> DataFrame:
    """Compare weekly conversion and mean revenue for visitor-days with and without a search.

    `lift` is the ratio of the two conversion rates. Takes `visitor_activity` or `visitor_day_kpis`.
    """
    searched = F.col("search_flg").isNotNull()
    revenue = F.coalesce("user_revenue", F.lit(0.0))
    converted = (revenue > 0).cast("int")
    weekly_stats = (
        filter_valid_dates(visitor_days)
        .groupBy(week_start("day").alias("week_start"))
        .agg(
            F.count_if(searched).alias("searcher_days"),
            F.count_if(~searched).alias("other_days"),
            F.avg(F.when(searched, converted)).alias("searcher_conversion"),
            F.avg(F.when(~searched, converted)).alias("other_conversion"),
            F.avg(F.when(searched, revenue)).alias("searcher_revenue"),
            F.avg(F.when(~searched, revenue)).alias("other_revenue"),
        )
    )
    return weekly_stats.withColumn(
        "lift", F.try_divide("searcher_conversion", "other_conversion")
    )


def searcher_retention_cohorts(visitor_days: DataFrame) -> DataFrame:
    """Compute weekly retention by cohort: first-visit week and whether the first day had a search.

    Each visitor is aggregated to one row of active weeks, so row size is bounded by the number of
    calendar weeks.
    """
    visit = F.struct("day", F.col("search_flg").isNotNull().alias("searched"))
    visitors = (
        filter_valid_dates(visitor_days.filter(F.col("fullvisitorid").isNotNull()))
        .groupBy("fullvisitorid")
        .agg(
            F.min(visit).alias("first"), F.collect_set(week_start("day")).alias("weeks")
        )
    )
    visitor_weeks = visitors.select(
        week_start("first.day").alias("cohort_week"),
        F.col("first.searched").alias("searched_first"),
        F.explode("weeks").alias("week"),
    )
    cohort_keys = ["cohort_week", "searched_first"]
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_later")
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy(*cohort_keys))
    return (
        visitor_weeks.groupBy(*cohort_keys, weeks_later)
        .agg(F.count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )
