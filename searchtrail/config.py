"""Per-shop configuration: tracking codes, traffic filters and report destinations."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Tracking:
    """The shop's tracking codes for search events and e-commerce actions."""

    search_category: str = "search"
    cart_action: str = "3"
    checkout_action: str = "5"
    purchase_action: str = "6"


DEFAULT_TRACKING = Tracking()


@dataclass(frozen=True)
class TrafficRules:
    """Two unanchored regular expressions used to filter sessions.

    Attributes:
        hostname: A session is kept if any of its hits has a matching host.
        network: A session is dropped if its lower-cased network provider matches. The pattern is
            used as written, so upper-case letters never match and an empty pattern drops every
            session.
    """

    hostname: str
    network: str


@dataclass(frozen=True)
class ReportConfig:
    """Configuration for one deployment of the daily report.

    Attributes:
        source: The session data location; see `searchtrail.sources.sessions.scan_sessions`.
        destination: The catalog table that holds the reports, one partition per day.
        traffic: The rules for filtering sessions.
        total_days: How many days of reports to retain, counting back from yesterday.
        query_path: A SQL template to run in place of the built-in search report.
        tracking: The tracking codes.
    """

    source: str
    destination: str
    traffic: TrafficRules
    total_days: int
    query_path: str | None = None
    tracking: Tracking = DEFAULT_TRACKING

    def __post_init__(self) -> None:
        if self.total_days < 1:
            raise ValueError(f"total_days must be at least 1, not {self.total_days}")

    @classmethod
    def from_file(cls, path: str | Path) -> ReportConfig:
        """Load a JSON config file whose keys and nesting match the attributes."""
        values = json.loads(Path(path).read_text(encoding="utf-8"))
        values["traffic"] = TrafficRules(**values["traffic"])
        values["tracking"] = Tracking(**values.get("tracking", {}))
        return cls(**values)
