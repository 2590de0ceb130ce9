"""Day keys, shard names and timestamps. Nothing here depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# The day in a shard's name: the digits after its last underscore that digits follow.
SHARD_DAY_PATTERN = r"(?d).*_([0-9]+)"


def to_day(key: Column | str) -> Column:
    """The date that a `yyyyMMdd` key names; null unless it is eight digits and a real day."""
    well_formed = F.rlike(key, F.lit(r"\A(?!0000)[0-9]{8}\z"))
    iso = F.concat_ws(
        "-", F.substring(key, 1, 4), F.substring(key, 5, 2), F.substring(key, 7, 2)
    )
    return F.when(well_formed, iso.try_cast("date"))


def to_day_key(moment: Column | str) -> Column:
    """The `yyyyMMdd` key of a date or timestamp."""
    return F.date_format(F.to_date(moment), "yyyyMMdd")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def shard_day(suffix: Column | str, *, at_end: bool = False) -> Column:
    """The last run of digits that follows an underscore in a shard's name; null if there is none.

    `sessions_20240301_restored` gives `20240301`, but `sessions_20240301_2` gives `2`. With
    `at_end`, the name must end with the digits.
    """
    pattern = SHARD_DAY_PATTERN + (r"\z" if at_end else "")
    return F.get(F.regexp_extract_all(suffix, F.lit(pattern), 1), 0)


def report_day(suffix: Column | str) -> Column:
    """The key of the report that a shard belongs to: its `shard_day`, if that is a real day."""
    day = shard_day(suffix)
    return F.when(to_day(day).isNotNull(), day)


def epoch_micros(moment: Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, untouched by daylight saving."""
    elapsed = moment - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def interval_of(duration: timedelta) -> Column:
    """A duration as an interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))
