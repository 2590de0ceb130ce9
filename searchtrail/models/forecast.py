"""Forecast daily demand for each search term."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.operators.enrich import filter_valid_dates
from searchtrail.workspace import materialize

# Number of recent occurrences of a weekday used to compute its median traffic.
TRAFFIC_WEEKS = 4

# Absolute discount on each term's count, because many terms searched once never recur.
DISCOUNT = 0.75

# Standard deviations from the baseline beyond which last week's change is significant.
CHANGE_SIGMAS = 2


def daily_demand(records: DataFrame) -> DataFrame:
    """Count `sessions` per non-empty term and valid `day`."""
    valid_records = filter_valid_dates(records.filter(F.col("search") != ""))
    return valid_records.groupBy("search", "day").agg(F.count("*").alias("sessions"))


def _estimate_traffic(totals: dict[date, int], day: date) -> float:
    """Estimate total demand on `day` from recent matching weekdays, or any recent days if none."""
    sample_days = [d for d in sorted(totals) if d.weekday() == day.weekday()] or sorted(
        totals
    )
    return float(median([totals[d] for d in sample_days[-TRAFFIC_WEEKS:]] or [0]))


def forecast_demand(history: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Return a daily `forecast` per term for `days` days from `start`, given prior `daily_demand`.

    The forecast is the term's share of total demand times the expected traffic for that weekday.
    The long-run share is adjusted towards last week's to the extent that the difference exceeds
    Poisson noise.
    """
    totals = dict(history.groupBy("day").sum("sessions").collect())
    last_week = start - timedelta(days=7)
    total_traffic = max(sum(totals.values()), 1)
    recent_traffic = max(
        sum(count for day, count in totals.items() if day >= last_week), 1
    )

    terms = history.groupBy("search").agg(
        ((F.sum("sessions") - DISCOUNT) * (recent_traffic / total_traffic)).alias(
            "usual"
        ),
        F.sum(F.when(F.col("day") >= last_week, F.col("sessions")).otherwise(0)).alias(
            "recent"
        ),
    )
    change = F.col("recent") - F.col("usual")
    noise_threshold = CHANGE_SIGMAS**2 * (F.col("usual") + 1)
    change_weight = F.greatest(
        F.lit(0.0), 1 - F.try_divide(noise_threshold, change * change)
    )
    share = (F.col("usual") + change_weight * change) / recent_traffic

    traffic = [
        _estimate_traffic(totals, start + timedelta(days=offset))
        for offset in range(days)
    ]
    return terms.select(
        "*", F.posexplode(F.lit(traffic)).alias("ahead", "traffic")
    ).select(
        "search",
        F.date_add(F.lit(start), "ahead").alias("day"),
        (share * F.col("traffic")).alias("forecast"),
    )


def term_demand_forecast(records: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Forecast `days` days from `start` using only earlier records, and join `actual` demand."""
    demand = materialize(daily_demand(records))
    forecasts = forecast_demand(demand.filter(F.col("day") < start), start, days)
    actuals = demand.filter(F.col("day") >= start)
    return forecasts.join(actuals, ["search", "day"], "left").select(
        "search", "day", F.zeroifnull("sessions").alias("actual"), "forecast"
    )
