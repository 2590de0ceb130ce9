"""Column expressions for detecting results pages and parsing query strings in page paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchtrail.functions.arrays import let
from searchtrail.functions.text import lower_and_fold_accents

# The URL parameter that holds the search phrase on a results page.
QUERY_PARAMETER = "q"


def is_results_page(phrase: Column, path: Column) -> Column:
    """Check whether the path contains every word of the phrase, as typed or normalized.

    Normalizing lowercases a word and folds its accents. This is a substring match on the undecoded
    path, so `out` matches `/checkout`. Returns null if the phrase or the path is null.
    """
    return F.forall(
        F.split(phrase, " "),
        lambda word: path.contains(word)
        | F.lower(path).contains(lower_and_fold_accents(word)),
    )


def raw_query(path: Column) -> Column:
    """Extract the URL-encoded search phrase from a path, or an empty string if absent."""
    return F.regexp_extract(path, f"[?&]{QUERY_PARAMETER}=([^&#]*)", 1)


def decode_query(query: Column) -> Column:
    """Decode a form-encoded query. If any percent escape is malformed, only `+` is replaced."""
    is_malformed = query.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(is_malformed, F.replace(query, F.lit("+"), F.lit(" "))).otherwise(
        F.try_url_decode(query)
    )


def refinements(path: Column) -> Column:
    """Return a path's distinct `(param_name, param_value)` pairs, excluding the search phrase."""

    def parse_param(param: Column) -> Column:
        return let(
            F.split(param, "=", 2),
            lambda parts: F.struct(
                F.lower(parts[0]).alias("param_name"),
                F.coalesce(F.get(parts, 1), F.lit("")).alias("param_value"),
            ),
        )

    params = F.transform(
        F.split(F.regexp_extract(path, r"\?([^#]*)", 1), "&"), parse_param
    )
    return F.array_distinct(
        F.filter(params, lambda p: ~p.param_name.isin("", QUERY_PARAMETER))
    )
