"""Traffic filters that select eligible sessions. A session is always kept or dropped as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrail.config import TrafficRules
from searchtrail.functions.arrays import any_where
from searchtrail.functions.money import declared_revenue_micros, to_units


def matches_hostname(pattern: str) -> Column:
    """Return whether any hit in the session has a matching hostname; never null."""
    return any_where("hits", lambda hit: hit.page.hostname.rlike(pattern))


def matches_network(pattern: str) -> Column:
    """Return whether the session's lower-cased network provider matches; null if it is unknown."""
    return F.lower("geonetwork.networkLocation").rlike(pattern)


def is_eligible(rules: TrafficRules) -> Column:
    """Return whether the session passes both traffic rules."""
    return ~matches_network(rules.network) & matches_hostname(rules.hostname)


def keep_hostname(sessions: DataFrame, pattern: str) -> DataFrame:
    """Keep the sessions with at least one hit on a matching hostname, retaining all their hits."""
    return sessions.filter(matches_hostname(pattern))


def exclude_network(sessions: DataFrame, pattern: str) -> DataFrame:
    """Drop the sessions from a matching network, and those whose network is unknown."""
    return sessions.filter(~matches_network(pattern))


def eligible_sessions(sessions: DataFrame, rules: TrafficRules) -> DataFrame:
    """Keep the sessions on the shop's hostnames, excluding staff and data-centre networks."""
    return sessions.filter(is_eligible(rules))


def session_revenue(sessions: DataFrame) -> DataFrame:
    """Add `revenue`, the session's declared total in currency units."""
    return sessions.withColumn("revenue", to_units(declared_revenue_micros()))
