"""Data quality audits of the report's input: filtered traffic, bad rows, bots and missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking, TrafficRules
from searchtrail.functions.arrays import count_where, length, let, map_groups, total
from searchtrail.functions.dates import shard_day, to_day, to_day_key
from searchtrail.functions.hits import has_action, has_click, is_search, search_label
from searchtrail.functions.money import declared_revenue_micros, sum_in_units, to_units
from searchtrail.functions.purchases import bought_lines
from searchtrail.functions.text import slug
from searchtrail.functions.urls import decode_query, raw_query
from searchtrail.operators.traffic import matches_network, matches_hostname
from searchtrail.schemas import VISIT_KEY


def _is_out_of_order(numbers: Column) -> Column:
    violations = F.filter(
        numbers, lambda n, index: n.isNull() | (n <= F.get(numbers, index - 1))
    )
    return length(violations) > 0


def shard_quality_audit(sessions: DataFrame) -> DataFrame:
    """Count the rows in each shard with data quality issues that distort the report.

    - `null_keys`: null visitor, visit or date. The report merges these rows with others.
    - `repeated_keys`: duplicate rows for a visit and date, which double-count its revenue.
    - `bad_dates`, `other_day`: the date is invalid, or differs from the shard date.
    - `no_hits`: no hits to match a hostname against, so the session is dropped.
    - `disordered`: hit numbers are null, duplicated or out of order.

    A row can be counted under multiple issues.
    """
    visit_counts = sessions.groupBy("table_suffix", *VISIT_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(length("hits") == 0).alias("no_hits"),
        F.count_if(let(F.col("hits.hitNumber"), _is_out_of_order)).alias("disordered"),
    )

    def count_rows(condition: Column, skip_per_key: int = 0) -> Column:
        return F.sum(F.when(condition, F.col("copies") - skip_per_key).otherwise(0))

    visitor, visit, date = map(F.col, VISIT_KEY)
    has_key = visitor.isNotNull() & visit.isNotNull() & date.isNotNull()
    has_valid_date = to_day(date).isNotNull()
    return (
        visit_counts.withColumn("shard_day", shard_day("table_suffix"))
        .groupBy("table_suffix", "shard_day")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows(~has_key).alias("null_keys"),
            count_rows(has_key, skip_per_key=1).alias("repeated_keys"),
            count_rows(~has_valid_date).alias("bad_dates"),
            count_rows(has_valid_date & ~date.eqNullSafe(F.col("shard_day"))).alias(
                "other_day"
            ),
            F.sum("no_hits").alias("no_hits"),
            F.sum("disordered").alias("disordered"),
        )
    )


def traffic_filter_audit(sessions: DataFrame, rules: TrafficRules) -> DataFrame:
    """Summarize the daily traffic and revenue that is retained or excluded by each traffic rule.

    Each session gets the first matching `outcome`. A sudden change in the shares usually means
    that a host was renamed or a pattern is out of date.
    """
    is_excluded = matches_network(rules.network)
    outcome = (
        F.when(~matches_hostname(rules.hostname), "other_host")
        .when(is_excluded.isNull(), "null_network")
        .when(is_excluded, "excluded_network")
        .otherwise("kept")
    )
    outcomes = sessions.groupBy("date", outcome.alias("outcome")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("fullvisitorid").alias("visitors"),
        sum_in_units(declared_revenue_micros()).alias("revenue"),
    )
    daily_total = F.sum("sessions").over(Window.partitionBy("date"))
    return outcomes.withColumn("session_share", F.col("sessions") / daily_total)


def robot_visitor_days(
    sessions: DataFrame,
    min_shared_sessions: int = 10,
    min_scraper_searches: int = 20,
    tracking: Tracking = DEFAULT_TRACKING,
) -> DataFrame:
    """Return the visitor-days with bot-like activity that inflates search counts.

    A `shared_id` has at least `min_shared_sessions` sessions in a day. A `scraper` has at least
    `min_scraper_searches` searches and no product clicks.
    """
    activity = (
        sessions.filter(F.col("fullvisitorid").isNotNull())
        .groupBy("fullvisitorid", "date")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(length("hits")).alias("hit_count"),
            F.sum(count_where("hits", lambda hit: is_search(hit, tracking))).alias(
                "searches"
            ),
            F.sum(count_where("hits", lambda hit: has_click(hit.product))).alias(
                "click_hits"
            ),
        )
    )
    is_scraper = (F.col("searches") >= min_scraper_searches) & (
        F.col("click_hits") == 0
    )
    reason = F.when(F.col("sessions") >= min_shared_sessions, "shared_id").when(
        is_scraper, "scraper"
    )
    count_columns = ["sessions", "hit_count", "searches", "click_hits"]
    classified = activity.select(
        "fullvisitorid", "date", reason.alias("reason"), *count_columns
    )
    return classified.filter(F.col("reason").isNotNull())


def revenue_reconciliation(
    sessions: DataFrame, tolerance: float = 0.005, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Reconcile each purchase session's declared total with the sum of its purchase lines.

    The report derives `user_revenue` from totals and attributed revenue from lines. Sessions with
    `status` `lines_higher` or `no_total` explain why attributed revenue can exceed `user_revenue`.
    """
    has_lines = F.exists(
        "hits",
        lambda hit: has_action(hit, tracking.purchase_action)
        & (length(hit.product) > 0),
    )
    amounts = (
        sessions.filter(declared_revenue_micros().isNotNull() | has_lines)
        .withColumn("lines", bought_lines(tracking).micros)
        .select(
            *VISIT_KEY,
            to_units(declared_revenue_micros()).alias("declared_revenue"),
            length("lines").alias("line_count"),
            to_units(total("lines")).alias("line_revenue"),
        )
    )
    declared_revenue = F.col("declared_revenue")
    line_revenue = F.col("line_revenue")
    status = (
        F.when(declared_revenue.isNull(), "no_total")
        .when(line_revenue.isNull(), "no_lines")
        .when(F.abs(declared_revenue - line_revenue) < tolerance, "match")
        .when(declared_revenue > line_revenue, "total_higher")
        .otherwise("lines_higher")
    )
    return amounts.withColumn("status", status)


def untracked_searches(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Find terms that appear in a session's page URLs without a matching search event.

    These come from bookmarks, links and tracking errors, and are missing from the report.
    `hit_count` counts the affected page hits and `sessions` counts the affected sessions.
    """

    def build_occurrence(phrase: Column, tracked: bool) -> Column:
        return F.struct(slug(phrase).alias("search"), F.lit(tracked).alias("tracked"))

    queries = F.filter(
        F.transform("hits.page.pagePath", raw_query), lambda query: query != ""
    )
    labels = F.array_compact(
        F.transform("hits", lambda hit: search_label(hit, tracking))
    )
    occurrences = F.concat(
        F.transform(
            queries, lambda query: build_occurrence(decode_query(query), tracked=False)
        ),
        F.transform(labels, lambda label: build_occurrence(label, tracked=True)),
    )
    term_stats = map_groups(
        occurrences,
        "search",
        lambda group: F.array_max(group).withField("hit_count", F.size(group)),
    )
    return (
        sessions.select(F.inline(term_stats))
        .filter(~F.col("tracked") & (F.col("search") != ""))
        .groupBy("search")
        .agg(F.sum("hit_count").alias("hit_count"), F.count("*").alias("sessions"))
    )


def _build_date_filter(df: DataFrame) -> Column:
    return F.col("date").isin(
        [row.date for row in df.select("date").distinct().collect()]
    )


def feed_export_reconciliation(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reconcile each visit's hit numbers between the raw feed and the export, for dates in both.

    Only distinct hit numbers are compared, so duplicates on either side are ignored. `status` is
    `match` or `differs`, or `feed_only` or `export_only` if the visit exists in only one source.
    """
    valid_feed = feed.withColumn("date", to_day_key("hit_time")).dropna(
        subset=list(VISIT_KEY)
    )
    valid_export = sessions.dropna(subset=list(VISIT_KEY))
    # Feed dates are derived from timestamps, so both collected lists are bounded by the number of
    # calendar days covered.
    on_shared_date = _build_date_filter(
        valid_export.filter(_build_date_filter(valid_feed))
    )

    all_hits = valid_feed.select(
        *VISIT_KEY, "hitnumber", F.lit(True).alias("is_fed")
    ).union(
        valid_export.select(*VISIT_KEY, F.explode_outer("hits.hitNumber"), F.lit(False))
    )
    distinct_hits = (
        all_hits.filter(on_shared_date)
        .groupBy(*VISIT_KEY, "hitnumber")
        .agg(
            F.max("is_fed").alias("in_feed"), F.max(~F.col("is_fed")).alias("in_export")
        )
    )

    def count_hits(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("hitnumber")))

    in_feed = F.col("in_feed")
    in_export = F.col("in_export")
    status = (
        F.when(~F.max(in_export), "feed_only")
        .when(~F.max(in_feed), "export_only")
        .when(count_hits(in_feed != in_export) == 0, "match")
        .otherwise("differs")
    )
    return distinct_hits.groupBy(*VISIT_KEY).agg(
        count_hits(in_feed).alias("feed_hits"),
        count_hits(in_export).alias("export_hits"),
        count_hits(in_feed & in_export).alias("shared_hits"),
        status.alias("status"),
    )
