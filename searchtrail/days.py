"""Helpers for day keys, the `yyyyMMdd` strings that identify shards and reports."""

import re
from datetime import UTC, date, datetime, timedelta


def parse_day(key: str) -> date:
    """Parse `key` as a date; raise `ValueError` unless it is a valid `yyyyMMdd` date."""
    if not re.fullmatch(r"[0-9]{8}", key):
        raise ValueError(f"{key!r} is not a day written as yyyyMMdd")
    try:
        return date.fromisoformat(key)
    except ValueError as error:
        raise ValueError(f"{key!r} is not a day of the calendar") from error


def day_key(day: date, offset: int = 0) -> str:
    """Return the key for `day` plus `offset` days."""
    return (day + timedelta(days=offset)).isoformat().replace("-", "")


def day_range(first: str, last: str) -> list[str]:
    """Return the keys from `first` to `last`, inclusive."""
    start, end = parse_day(first), parse_day(last)
    if start > end:
        raise ValueError(f"the range {first} to {last} ends before it starts")
    return [day_key(start, offset) for offset in range((end - start).days + 1)]


def days_before(today: date, count: int) -> list[str]:
    """Return the keys of the `count` days before `today`, oldest first."""
    return [day_key(today, offset) for offset in range(-count, 0)]


def current_day() -> date:
    """Return the current date in UTC, the time zone of all timestamps in the data."""
    return datetime.now(UTC).date()
