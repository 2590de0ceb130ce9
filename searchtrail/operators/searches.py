"""Extract search segments, their hits and hit-level flags from sessions, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.hits import credited_sku, search_label
from searchtrail.functions.segments import session_segments
from searchtrail.functions.urls import is_results_page
from searchtrail.operators.enrich import normalize_terms
from searchtrail.operators.hits import flatten_hits


def segment_searches(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per session and `segment`; segment 0 holds the hits before the first search.

    In the output, `hits` holds the segment's hits, search event first, and `indexes` holds their
    positions in the session's array. `last_hit` is the highest hit number in the whole session.
    """
    with_last_hit = sessions.withColumn("last_hit", F.array_max("hits.hitNumber"))
    passthrough_cols = [column for column in with_last_hit.columns if column != "hits"]
    return with_last_hit.select(*passthrough_cols, F.inline(session_segments(tracking)))


def carry_search_phrase(
    segments: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Add the search `phrase` from each segment's first hit, and its slug, `search`.

    A search event without a label yields nulls: it ends the previous phrase without starting one.
    """
    with_phrase = segments.withColumn(
        "phrase", search_label(F.col("hits")[0], tracking)
    )
    return normalize_terms(with_phrase, "phrase")


def keep_search_hits(rows: DataFrame) -> DataFrame:
    """Keep the segments, or their flattened hits, that have a non-null `phrase`."""
    return rows.filter(F.col("phrase").isNotNull())


def flag_results_pages(
    hits: DataFrame, phrase: str = "phrase", path: str = "page_path"
) -> DataFrame:
    """Add `on_results`: whether the hit is on the results page for its phrase."""
    return hits.withColumn("on_results", is_results_page(F.col(phrase), F.col(path)))


def detect_result_clicks(hits: DataFrame) -> DataFrame:
    """Add `sku_clicked`, the product credited with a click on a results page."""
    clicked_sku = F.when(F.col("on_results"), credited_sku(F.col("products")))
    return hits.withColumn("sku_clicked", clicked_sku)


def flag_search_bounces(hits: DataFrame) -> DataFrame:
    """Add `bounce`: 1 if the session ended on this results page, even with a click; else null."""
    is_bounce = F.col("on_results") & (F.col("hit_number") == F.col("last_hit"))
    return hits.withColumn("bounce", F.when(is_bounce, 1).cast("long"))


def extract_search_segments(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per search: each segment that has a phrase, with its slug and its hits."""
    return (
        sessions.transform(segment_searches, tracking)
        .transform(carry_search_phrase, tracking)
        .transform(keep_search_hits)
    )


def search_hits(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per hit of a search, flagging results pages, result clicks and bounces."""
    return (
        extract_search_segments(sessions, tracking)
        .transform(flatten_hits)
        .transform(flag_results_pages)
        .transform(detect_result_clicks)
        .transform(flag_search_bounces)
    )
