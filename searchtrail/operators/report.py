"""The search report: searches, clicks and revenue per visitor and day.

Sessions are summarized within their input partitions, and only the summaries are shuffled. They are
aggregated per term and then per visitor, both times with map-side aggregation, so even a visitor id
shared by a third of all sessions reaches its final task as one row per distinct term.

Flags are 1 or null, and a sum with no input values is null, never 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.arrays import any_where, length, total
from searchtrail.functions.money import declared_revenue_micros, sum_in_units, to_units
from searchtrail.functions.segments import attributed_records, segment_openers
from searchtrail.operators.records import record_measures

VISITOR_DAY_KEY = ("fullvisitorid", "date")

MEASURE_COLUMNS = (
    "search_flg",
    "net_search_flg",
    "search_rvn",
    "net_search_rvn",
    "u_conversion",
    "u_search_conversion",
    "net_clicks",
)


def summarize_sessions(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return each session's report input: its search records, or one row with a null `search`.

    Session revenue, `user_micros`, is set on the session's first row only. `net_clicks` is the
    `click` value of records with attributed revenue.
    """
    records = attributed_records(tracking)
    is_first = F.coalesce(F.col("place"), F.lit(0)) == 0
    return (
        sessions.select("*", F.posexplode_outer(records).alias("place", "record"))
        .select("*", "record.*")
        .withColumns(
            record_measures()
            | {"user_micros": F.when(is_first, declared_revenue_micros())}
        )
        .withColumn("net_clicks", F.when(F.col("net_micros") > 0, F.col("click")))
        .drop("hits", "place", "record")
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate summaries per visitor, date and term, without changing the resulting report."""
    sum_cols = ("freq", "click", "bounce", "net_micros", "user_micros", "net_clicks")
    return summaries.groupBy(*by, *VISITOR_DAY_KEY, "search").agg(
        *[F.sum(column).alias(column) for column in sum_cols]
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).cast("long")


def _term_sums() -> list[Column]:
    return [
        F.sum("freq").alias("freq"),
        F.sum("click").alias("clicks"),
        F.sum("net_micros").alias("net_micros"),
        F.sum("bounce").alias("bounce"),
    ]


def _visitor_sums() -> list[Column]:
    return [
        F.sum("user_micros").alias("user_micros"),
        F.sum("net_clicks").alias("net_clicks"),
    ]


def _with_measures(totals: DataFrame) -> DataFrame:
    revenue = to_units(F.col("user_micros"))
    has_search = F.col("freq") > 0
    has_purchase = revenue > 0
    return totals.withColumns(
        {
            "user_revenue": revenue,
            "search_flg": _flag(has_search),
            "net_search_flg": _flag(F.col("net_clicks") > 0),
            "search_rvn": F.when(has_search, revenue),
            "net_search_rvn": to_units(F.col("net_micros")),
            "u_conversion": _flag(has_purchase),
            "u_search_conversion": _flag(has_search & has_purchase),
        }
    ).drop("user_micros", "net_micros")


def visitor_term_stats(records: DataFrame) -> DataFrame:
    """Aggregate records per visitor, date and term. `freq` and `clicks` count sessions."""
    totals = records.groupBy(*VISITOR_DAY_KEY, "search").agg(*_term_sums())
    revenue = to_units(F.col("net_micros")).alias("net_revenue")
    return totals.select(
        *VISITOR_DAY_KEY, "search", "freq", "clicks", revenue, "bounce"
    )


def visitor_day_kpis(summaries: DataFrame) -> DataFrame:
    """Return one flat row of KPIs per visitor and date, using a single shuffle.

    Includes `user_revenue`, the day's `freq`, `clicks` and `bounce`, and the `MEASURE_COLUMNS`:

    - `search_flg`: the visitor searched. `search_rvn`: their total revenue that day, if so.
    - `net_search_flg`: revenue was attributed to a search. `net_search_rvn`: the attributed amount.
    - `u_conversion`: the visitor purchased. `u_search_conversion`: also searched, in any session.
    - `net_clicks`: the number of records with attributed revenue.
    """
    return _with_measures(
        summaries.groupBy(*VISITOR_DAY_KEY).agg(*_term_sums(), *_visitor_sums())
    )


def visitor_day_rollup(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `visitor_day_kpis` plus `search_data`, the day's sorted terms, and the count `terms`.

    `by` adds grouping columns to separate reports built together, such as those of several days.
    """
    per_term = merge_summaries(summaries, by).withColumnRenamed("click", "clicks")
    term_struct = F.struct(
        "search",
        "freq",
        "clicks",
        to_units(F.col("net_micros")).alias("net_revenue"),
        "bounce",
    )
    term_structs = F.collect_list(F.when(F.col("search").isNotNull(), term_struct))
    sum_cols = ("freq", "clicks", "net_micros", "bounce", "user_micros", "net_clicks")
    per_day = per_term.groupBy(*by, *VISITOR_DAY_KEY).agg(
        F.sort_array(term_structs).alias("search_data"),
        F.count("search").alias("terms"),
        *[F.sum(column).alias(column) for column in sum_cols],
    )
    return _with_measures(per_day)


def build_report(
    summaries: DataFrame, by: Sequence[str] = (), *, keep_visitor: bool = False
) -> DataFrame:
    """Aggregate session summaries into rows of `schemas.REPORT_SCHEMA`, one per visitor and date.

    The visitor id is omitted unless `keep_visitor` is set, so duplicate rows are valid.
    """
    keys = VISITOR_DAY_KEY if keep_visitor else ("date",)
    results = F.struct("search_data", *MEASURE_COLUMNS).alias("results")
    return visitor_day_rollup(summaries, by).select(*by, *keys, "user_revenue", results)


def search_kpis(
    sessions: DataFrame,
    tracking: Tracking = DEFAULT_TRACKING,
    by: Sequence[str] = (),
    *,
    keep_visitor: bool = False,
) -> DataFrame:
    """Build the nested search report from `sessions`, including visitors who never searched."""
    return build_report(
        summarize_sessions(sessions, tracking), by, keep_visitor=keep_visitor
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten nested report rows back into the columns of `visitor_day_rollup`."""
    count_cols = ("freq", "clicks", "bounce")
    totals = {name: total(f"search_data.{name}").cast("long") for name in count_cols}
    flattened = report.select("*", "results.*").drop("results")
    return flattened.withColumns({"terms": length("search_data")} | totals)


def visitor_activity(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return `user_revenue` and `search_flg` per visitor and date, using only `SEARCH_FIELDS`."""
    phrases = segment_openers(tracking).phrase
    search_flag = _flag(any_where(phrases, lambda phrase: phrase.isNotNull()))
    return sessions.groupBy(*VISITOR_DAY_KEY).agg(
        sum_in_units(declared_revenue_micros()).alias("user_revenue"),
        F.max(search_flag).alias("search_flg"),
    )
