"""Search records: one row per session and search term, the grain at which searches are counted.

There are three variants with different columns, so a job reads and computes only what it needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.money import to_units
from searchtrail.functions.segments import attributed_records, journey, term_records


def record_measures() -> dict[str, Column]:
    """Return the report's per-record count expressions: `click` is 0 or 1, `bounce` is 1 or null.

    `freq` is 1 however often the term was submitted. All are null on a row without a term.
    """
    measures = {
        "freq": F.when(F.col("search").isNotNull(), 1),
        "click": F.array_size("clicked_skus") > 0,
        "bounce": F.when(F.col("exited"), 1),
    }
    return {name: expr.cast("long") for name, expr in measures.items()}


def searched_terms(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return records with `search` and no measures. Requires `SEARCH_FIELDS`."""
    terms = F.array_distinct(journey(tracking))
    return sessions.select("*", F.explode(terms).alias("search")).drop("hits")


def clicked_skus(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return records with `clicked_skus`, `freq`, `click` and `bounce`. Requires `CLICK_FIELDS`."""
    records = sessions.select("*", F.inline(term_records(tracking)))
    return records.drop("hits").withColumns(record_measures())


def session_term_stats(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return records that also include attributed revenue, as `net_micros` and `net_revenue`.

    Requires `REPORT_FIELDS`.
    """
    records = sessions.select("*", F.inline(attributed_records(tracking)))
    revenue_cols = {"net_revenue": to_units(F.col("net_micros"))}
    return records.drop("hits").withColumns(record_measures() | revenue_cols)
