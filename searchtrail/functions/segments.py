"""Search segments and term records, computed from the `hits` column of each session row.

A segment is a search event and every hit up to the next one. Operating on the array within the
row needs no session key (exports have none) and no shuffle of hits. Sessions are summarized in
their input partitions, so visitors with many sessions do not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchtrail.config import Tracking
from searchtrail.functions.arrays import (
    any_where,
    let,
    map_groups,
    map_runs,
    elements_at,
    total,
)
from searchtrail.functions.hits import credited_sku, has_click, is_search, search_label
from searchtrail.functions.purchases import spending
from searchtrail.functions.reuse import built_once
from searchtrail.functions.text import slug
from searchtrail.functions.urls import is_results_page


@built_once
def segment_openers(tracking: Tracking) -> Column:
    """Return `(segment, phrase)` for each segment in visit order, using only search events.

    The segment number is the running count of search events up to its hit number. Events with the
    same hit number start a single segment, which takes the phrase of the first in the array.
    """
    events = F.transform(
        F.filter("hits", lambda hit: is_search(hit, tracking)),
        lambda hit, index: F.struct(
            hit.hitNumber.alias("number"),
            (-index).alias("earliest_last"),
            hit.eventInfo.eventLabel.alias("phrase"),
        ),
    )

    def deduplicate_by_hit_number(sorted_events: Column) -> Column:
        def get_segment_start(event: Column, index: Column) -> Column:
            next_event = F.get(sorted_events, index + 1)
            return F.when(
                next_event.isNull() | ~next_event.number.eqNullSafe(event.number),
                F.struct(
                    (index + 1).cast("long").alias("segment"),
                    event.phrase.alias("phrase"),
                ),
            )

        return F.array_compact(F.transform(sorted_events, get_segment_start))

    return let(F.sort_array(events), deduplicate_by_hit_number)


@built_once
def journey(tracking: Tracking) -> Column:
    """Return the slug of each segment that has a phrase, in visit order, keeping duplicates."""
    return F.transform(F.array_compact(segment_openers(tracking).phrase), slug)


def segment_indexes(hits: Column, tracking: Tracking) -> Column:
    """Return each segment's indexes into `hits`, in visit order.

    The search event comes first in its segment. Any hits before the first search form a leading
    segment with no search event. Null hit numbers sort first and compare as equal.
    """
    sort_keys = F.transform(
        hits,
        lambda hit, index: F.struct(
            hit.hitNumber.alias("number"),
            (~is_search(hit, tracking)).alias("follows"),
            index.alias("index"),
        ),
    )
    return map_runs(
        F.sort_array(sort_keys),
        lambda current, previous: ~current.follows
        & ~current.number.eqNullSafe(previous.number),
        lambda run: run["index"],
    )


@built_once
def session_segments(tracking: Tracking) -> Column:
    """Return `(segment, hits, indexes)` for each segment; segment 0 precedes the first search."""
    hits = F.col("hits")
    # Zip in reverse order, because only the leading segment can lack a search event.
    return F.zip_with(
        F.reverse(segment_indexes(hits, tracking)),
        F.reverse(segment_openers(tracking).segment),
        lambda indexes, segment_number: F.struct(
            F.zeroifnull(segment_number).alias("segment"),
            elements_at(hits, indexes).alias("hits"),
            indexes.alias("indexes"),
        ),
    )


@built_once
def served_pages(tracking: Tracking) -> Column:
    """Return each segment's slug and results page hits as `(search, pages)`, in visit order."""

    def get_pages(segment: Column) -> Column:
        phrase = search_label(segment[0], tracking)
        pages = F.filter(
            segment, lambda hit: is_results_page(phrase, hit.page.pagePath)
        )
        return F.struct(slug(phrase).alias("search"), pages.alias("pages"))

    hits = F.col("hits")
    return F.transform(
        segment_indexes(hits, tracking),
        lambda indexes: let(elements_at(hits, indexes), get_pages),
    )


@built_once
def segment_outcomes(tracking: Tracking) -> Column:
    """Return `(search, clicks, exited)` for each segment that has a phrase, in visit order.

    `clicks` holds `(hit_number, sku)` for each click on a results page. `exited` is true if the
    session's last hit is a results page of the segment. Returns null if there are no searches.
    """

    def build_outcomes(last_hit_number: Column) -> Column:
        def is_last(hit: Column) -> Column:
            return hit.hitNumber == last_hit_number

        def build_segment_outcome(segment: Column) -> Column:
            return let(
                search_label(segment[0], tracking),
                lambda phrase: F.when(
                    phrase.isNotNull(), _summarize_segment(phrase, segment, is_last)
                ),
            )

        def map_segments(hits: Column) -> Column:
            return F.transform(
                segment_indexes(hits, tracking),
                lambda indexes: let(elements_at(hits, indexes), build_segment_outcome),
            )

        # Most hits cannot affect an outcome, so filter them out before sorting.
        relevant_hits = F.filter(
            "hits",
            lambda hit: is_search(hit, tracking)
            | is_last(hit)
            | has_click(hit.product),
        )
        return F.array_compact(let(relevant_hits, map_segments))

    has_search = F.exists("hits", lambda hit: is_search(hit, tracking))
    return F.when(has_search, let(F.array_max("hits.hitNumber"), build_outcomes))


def _summarize_segment(
    phrase: Column, segment: Column, is_last: Callable[[Column], Column]
) -> Column:
    def is_results_hit(hit: Column) -> Column:
        return is_results_page(phrase, hit.page.pagePath)

    def extract_click(hit: Column) -> Column:
        return let(
            credited_sku(hit.product),
            lambda sku: F.when(
                sku.isNotNull() & is_results_hit(hit),
                F.struct(hit.hitNumber.alias("hit_number"), sku.alias("sku")),
            ),
        )

    return F.struct(
        slug(phrase).alias("search"),
        F.array_compact(F.transform(segment, extract_click)).alias("clicks"),
        any_where(segment, lambda hit: is_last(hit) & is_results_hit(hit)).alias(
            "exited"
        ),
    )


@built_once
def term_records(tracking: Tracking) -> Column:
    """Return `(search, clicked_skus, exited)` for each distinct search slug in the session."""
    return map_groups(
        segment_outcomes(tracking),
        "search",
        lambda outcomes: F.struct(
            outcomes[0].search.alias("search"),
            F.sort_array(F.array_distinct(F.flatten(outcomes.clicks).sku)).alias(
                "clicked_skus"
            ),
            F.array_max(outcomes.exited).alias("exited"),
        ),
    )


def attributed_micros(clicked_skus: Column, revenue_by_sku: Column) -> Column:
    """Sum the revenue of the clicked SKUs, without rolling them up to parents; null if none."""
    return total(
        F.transform(clicked_skus, lambda sku: F.try_element_at(revenue_by_sku, sku))
    )


@built_once
def attributed_records(tracking: Tracking) -> Column:
    """Return `term_records` with `net_micros`, the session's revenue from each term's clicked SKUs.

    Event order is ignored, and a product clicked under two terms is attributed in full to both.
    """

    def attribute_revenue(records: Column) -> Column:
        def with_revenue(revenue_by_sku: Column) -> Column:
            return F.transform(
                records,
                lambda r: r.withField(
                    "net_micros", attributed_micros(r.clicked_skus, revenue_by_sku)
                ),
            )

        has_clicked_skus = F.exists(
            records, lambda record: F.size(record.clicked_skus) > 0
        )
        return let(F.when(has_clicked_skus, spending(tracking)), with_revenue)

    return let(term_records(tracking), attribute_revenue)
