"""Drop report days that are older than the retention window."""

from datetime import date

from searchtrail.days import day_key
from searchtrail.sources.tables import DayTable


def last_expired_day(today: date, retention_days: int) -> str:
    """Return the latest expired day, given that the `retention_days` before `today` are kept."""
    retains_all_days = retention_days >= (today - date.min).days
    return "00000000" if retains_all_days else day_key(today, -(1 + retention_days))


def expire_days(
    table: DayTable, today: date, retention_days: int, *, exact: bool = False
) -> list[str]:
    """Drop expired days from `table` and return them.

    By default, drop every day older than the retention window, including any left by missed runs.
    With `exact`, drop only the day that expired today, which preserves older backfills.
    """
    cutoff = last_expired_day(today, retention_days)
    expired = [
        day
        for day in table.started_days()
        if (day == cutoff if exact else day <= cutoff)
    ]
    table.drop_days(expired)
    return expired
