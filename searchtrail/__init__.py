"""Site-search analytics for e-commerce, built on PySpark."""

from searchtrail.config import ReportConfig, Tracking, TrafficRules

__all__ = ["ReportConfig", "Tracking", "TrafficRules"]
