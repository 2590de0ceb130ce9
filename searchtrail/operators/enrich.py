"""DataFrame transformations that normalise label, SKU and date key columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.functions.dates import to_day
from searchtrail.functions.purchases import parent_sku
from searchtrail.functions.text import slug, without_accents


def fold_accents(df: DataFrame, column: str) -> DataFrame:
    """Add `folded`, the text with accents removed from lower-case letters."""
    return df.withColumn("folded", without_accents(F.col(column)))


def normalize_terms(df: DataFrame, column: str) -> DataFrame:
    """Add `search`, the slug used to group spelling variants of a phrase."""
    return df.withColumn("search", slug(F.col(column)))


def roll_up_skus(df: DataFrame, column: str) -> DataFrame:
    """Add `sku`, the parent product of a SKU."""
    return df.withColumn("sku", parent_sku(F.col(column)))


def normalize_date_keys(
    df: DataFrame,
    column: str = "date",
    pattern: str = "yyyy-MM-dd",
    *,
    strict: bool = False
) -> DataFrame:
    """Add each date key's `status` (missing, valid or invalid) and reformatted date, `iso_day`.

    Keys are not trimmed or repaired. With `strict`, an invalid key fails the job; a missing key
    never does.
    """
    date_key = F.col(column)
    parsed_date = to_day(column)
    is_missing = date_key.isNull() | (date_key == "")
    if strict:
        message = F.concat(F.lit("not a day written as yyyyMMdd: "), date_key)
        df = df.filter(
            F.assert_true(is_missing | parsed_date.isNotNull(), message).isNull()
        )
    status = (
        F.when(is_missing, "missing")
        .when(parsed_date.isNotNull(), "valid")
        .otherwise("invalid")
    )
    return df.withColumns(
        {"status": status, "iso_day": F.date_format(parsed_date, pattern)}
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep the rows whose `date` is a valid date key, and add the parsed date as `day`."""
    return df.withColumn("day", to_day("date")).filter(F.col("day").isNotNull())
