"""Search term metrics: demand, click-through, exits and revenue over time.

Most functions take records (`searchtrail.operators.records`). Distinct visitors are counted by
aggregating on the visitor first, which spreads popular terms across tasks to avoid skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.days import day_key, days_before
from searchtrail.functions.arrays import map_groups
from searchtrail.functions.dates import week_start
from searchtrail.functions.money import sum_in_units, to_units
from searchtrail.functions.segments import segment_openers
from searchtrail.functions.text import slug, slug_words
from searchtrail.operators.enrich import filter_valid_dates
from searchtrail.operators.ranking import top_per_group, with_running_totals
from searchtrail.workspace import materialize


def term_demand(records: DataFrame) -> DataFrame:
    """Count the `sessions` that searched for each non-empty term."""
    non_empty = records.filter(F.col("search") != "")
    return non_empty.groupBy("search").agg(F.count("*").alias("sessions"))


def term_daily_kpis(records: DataFrame) -> DataFrame:
    """Compute demand, click-through, exits and attributed revenue per date and term.

    All counts except `visitors` are session counts. A buying session is one in which the term
    earned revenue.
    """
    return records.groupBy("date", "search").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("fullvisitorid").alias("visitors"),
        F.sum("click").alias("click_sessions"),
        F.count("bounce").alias("exit_sessions"),
        F.count_if(F.col("net_micros") > 0).alias("buying_sessions"),
        sum_in_units("net_micros").alias("net_revenue"),
        (F.sum("click") / F.count("*")).alias("click_rate"),
        (F.count("bounce") / F.count("*")).alias("exit_rate"),
    )


def top_terms_per_day(
    sessions: DataFrame, count: int = 20, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return each date's most searched terms, with their share and most frequent spelling.

    `session_share` is relative to all of that date's records with a non-empty term, not just the
    top terms. `top_phrase` is the most frequent raw search text, to display in place of the slug.
    """
    term_phrases = F.transform(
        segment_openers(tracking).phrase,
        lambda phrase: F.struct(slug(phrase).alias("search"), phrase.alias("phrase")),
    )
    phrases_by_term = map_groups(
        term_phrases,
        "search",
        lambda group: F.struct(
            group[0].search.alias("search"), group.phrase.alias("phrases")
        ),
    )
    phrase_counts = (
        sessions.select("date", F.inline(phrases_by_term))
        .filter(F.col("search") != "")
        .select("date", "search", F.posexplode("phrases").alias("place", "phrase"))
        .groupBy("date", "search", "phrase")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("place") == 0).alias("sessions"),
        )
    )
    terms = materialize(
        phrase_counts.groupBy("date", "search").agg(
            F.sum("sessions").alias("sessions"),
            F.min(F.struct(-F.col("uses"), "phrase")).phrase.alias("top_phrase"),
        )
    )
    totals = terms.groupBy(F.col("date").alias("of_date")).agg(
        F.sum("sessions").alias("total")
    )
    share = (F.col("sessions") / F.col("total")).alias("session_share")
    return (
        top_per_group(
            terms, ["date"], [F.desc("sessions"), "search"], count, "term_rank"
        )
        .join(totals, F.col("date").eqNullSafe(F.col("of_date")))
        .select("date", "search", "term_rank", "sessions", share, "top_phrase")
    )


def term_period_rollup(records: DataFrame) -> DataFrame:
    """Roll up search metrics by week, month and full period, per term and overall (null `search`).

    Records are pre-aggregated per visitor, so fewer rows are expanded into the six grouping sets.
    """
    periods = {"week": week_start("day"), "month": F.trunc("day", "month")}
    visitor_totals = (
        filter_valid_dates(records)
        .withColumns(periods)
        .groupBy("week", "month", "search", "fullvisitorid")
        .agg(
            F.count("*").alias("records"),
            F.sum("click").alias("clicked"),
            F.count("bounce").alias("exited"),
            F.sum("net_micros").alias("net_micros"),
        )
    )
    groupings = [
        period + term
        for period in (["week"], ["month"], [])
        for term in (["search"], [])
    ]
    metrics = visitor_totals.groupingSets(groupings, "week", "month", "search").agg(
        F.sum("records").alias("records"),
        F.count_distinct("fullvisitorid").alias("visitors"),
        F.sum("clicked").alias("clicked"),
        F.sum("exited").alias("exited"),
        sum_in_units("net_micros").alias("net_revenue"),
    )
    grain = F.when(F.col("week").isNotNull(), "week").when(
        F.col("month").isNotNull(), "month"
    )
    return metrics.select(
        grain.otherwise("all").alias("grain"),
        F.coalesce(*periods).alias("period_start"),
        "*",
    ).drop(*periods)


def rolling_week_term_kpis(records: DataFrame) -> DataFrame:
    """Compute rolling 7-day demand, visitors, click-through and revenue per term and active day.

    Distinct visitor counts are exact without replicating records into seven windows: a visitor is
    added to a term's running count on each day they search for it, and subtracted a week later or
    on the next day they search for it, whichever comes first.
    """
    visitor_days = (
        filter_valid_dates(records)
        .groupBy("search", "fullvisitorid", "day")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("click").alias("clicks"),
            F.sum("net_micros").alias("micros"),
        )
    )
    next_day = F.lead("day").over(
        Window.partitionBy("search", "fullvisitorid").orderBy("day")
    )
    is_entry = F.col("side") == 0
    daily = (
        visitor_days.withColumn("leaves", F.least(next_day, F.date_add("day", 7)))
        .select("*", F.posexplode(F.array("day", "leaves")).alias("side", "moment"))
        .groupBy("search", F.col("moment").alias("day"))
        .agg(
            *[
                F.sum(F.when(is_entry, F.col(c))).alias(c)
                for c in ("sessions", "clicks", "micros")
            ],
            F.count(F.when(is_entry, F.col("fullvisitorid"))).alias("entered"),
            F.count(F.when(~is_entry, F.col("fullvisitorid"))).alias("left"),
        )
    )
    cumulative_window = Window.partitionBy("search").orderBy(F.unix_date("day"))
    week_window = cumulative_window.rangeBetween(-6, 0)
    weekly_sessions = F.sum("sessions").over(week_window)
    return daily.select(
        "search",
        "day",
        "sessions",
        weekly_sessions.alias("sessions_7d"),
        F.sum(F.col("entered") - F.col("left"))
        .over(cumulative_window)
        .alias("visitors_7d"),
        F.try_divide(F.sum("clicks").over(week_window), weekly_sessions).alias(
            "click_rate_7d"
        ),
        to_units(F.sum("micros").over(week_window)).alias("net_revenue_7d"),
    ).filter(F.col("sessions").isNotNull())


def trending_terms(records: DataFrame, today: date, count: int = 100) -> DataFrame:
    """Return the terms with the highest week-over-week demand growth in the 14 days before `today`.

    `growth` is the ratio of the two weeks' sessions with add-one smoothing, so that new terms rank
    by their volume.
    """
    is_recent = F.col("date") >= day_key(today, -7)
    recent = F.col("recent_sessions")
    earlier = F.col("earlier_sessions")
    order = [F.desc("growth"), recent.desc(), "search"]
    trending = (
        records.filter(
            F.col("date").isin(days_before(today, 14)) & (F.col("search") != "")
        )
        .groupBy("search")
        .agg(
            F.count_if(is_recent).alias("recent_sessions"),
            F.count_if(~is_recent).alias("earlier_sessions"),
        )
        .filter(recent > earlier)
        .withColumn("growth", (recent + 1) / (earlier + 1))
        .orderBy(*order)
        .limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return trending.select(
        "search", rank.alias("trend_rank"), recent, earlier, "growth"
    )


def term_demand_tiers(
    records: DataFrame, head_percent: int = 50, torso_percent: int = 80
) -> DataFrame:
    """Rank all terms by demand and split them into head, torso and tail.

    A term's tier depends on the cumulative demand share of the terms ranked above it.
    """
    demand = materialize(term_demand(records))
    ranked = with_running_totals(
        demand,
        [F.desc("sessions"), "search"],
        term_rank=F.lit(1),
        so_far=F.col("sessions"),
    )
    total_sessions = demand.agg(F.sum("sessions")).scalar()

    def starts_below(percent: int) -> Column:
        return (F.col("so_far") - F.col("sessions")) * 100 < F.col("overall") * percent

    tier = F.when(starts_below(head_percent), "head").when(
        starts_below(torso_percent), "torso"
    )
    return ranked.withColumn("overall", total_sessions).select(
        "search",
        "sessions",
        "term_rank",
        (F.col("so_far") / F.col("overall")).alias("cumulative_share"),
        tier.otherwise("tail").alias("tier"),
    )


def search_word_kpis(records: DataFrame) -> DataFrame:
    """Compute clicks, exits and revenue per word; each word of a term gets full attribution."""
    terms = records.groupBy("search").agg(
        F.count("*").alias("uses"),
        F.sum("click").alias("clicks"),
        F.count("bounce").alias("exits"),
        F.sum("net_micros").alias("net_micros"),
    )
    return (
        terms.withColumn("word", F.explode(slug_words(F.col("search"))))
        .groupBy("word")
        .agg(
            F.count("*").alias("terms"),
            F.sum("uses").alias("records"),
            (F.sum("clicks") / F.sum("uses")).alias("click_rate"),
            (F.sum("exits") / F.sum("uses")).alias("exit_rate"),
            sum_in_units("net_micros").alias("net_revenue"),
        )
    )


def search_release_comparison(
    records: DataFrame, release_date: date, critical_z: float = 1.96
) -> DataFrame:
    """Run a two-proportion z-test on each term's click-through before and after a release.

    The `verdict` is `better` or `worse` beyond `critical_z`, by default the 5% significance level,
    and otherwise `unclear`. Terms searched in only one of the two periods are excluded.
    """
    is_after = F.col("day") >= release_date
    period_stats = (
        filter_valid_dates(records)
        .groupBy("search")
        .agg(
            F.count_if(~is_after).alias("sessions_before"),
            F.count_if(is_after).alias("sessions_after"),
            F.avg(F.when(~is_after, F.col("click"))).alias("rate_before"),
            F.avg(F.when(is_after, F.col("click"))).alias("rate_after"),
            F.avg("click").alias("pooled"),
        )
    )
    n_before = F.col("sessions_before")
    n_after = F.col("sessions_after")
    pooled = F.col("pooled")
    std_error = F.sqrt(pooled * (1 - pooled) * (1 / n_before + 1 / n_after))
    z_score = F.col("z_score")
    verdict = F.when(z_score > critical_z, "better").when(
        z_score < -critical_z, "worse"
    )
    return (
        period_stats.filter((n_before > 0) & (n_after > 0))
        .withColumn(
            "z_score",
            F.try_divide(F.col("rate_after") - F.col("rate_before"), std_error),
        )
        .withColumn("verdict", verdict.otherwise("unclear"))
        .drop("pooled")
    )
