"""Load deployment configurations from a table and look up results by their configured names.

A deployment has a `config_name`, a source `table_id`, a `query_path`, the patterns `hostname` and
`geonetworklocation`, and `total_days`. Its destination is `dest_project_id`, `dest_dataset_id` and
`dest_table_id` joined by dots, where `{}` is a placeholder for the day.
"""

import hashlib
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from searchtrail.config import ReportConfig, TrafficRules
from searchtrail.operators.joins import with_group_totals
from searchtrail.sources.tables import DayTable

log = logging.getLogger(__name__)

Site = tuple[str, ReportConfig]

# Destinations matching this pattern map one-to-one to table names.
_SIMPLE_DESTINATION_PATTERN = re.compile(
    r"[a-z0-9]+(-[a-z0-9]+)*(\.[a-z0-9]+(_[a-z0-9]+)*){2}_\{}"
)
_MAX_NAME_LENGTH = 100


def destination(day: str = "{}") -> Column:
    """Return a deployment's destination for `day`, or its pattern if no day is given."""
    pattern = F.concat_ws(".", "dest_project_id", "dest_dataset_id", "dest_table_id")
    return F.replace(pattern, F.lit("{}"), F.lit(day))


def table_name(pattern: str) -> str:
    """The table for all days of a destination: `my-shop.web.search_{}` is `my_shop__web__search`.

    Catalog names have fewer characters and no case, so an unusual pattern also gets its digest.
    """
    parts = (
        "_".join(re.findall("[a-z0-9]+", part)) for part in pattern.lower().split(".")
    )
    name = "__".join(parts)
    if _SIMPLE_DESTINATION_PATTERN.fullmatch(pattern) and len(name) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[:_MAX_NAME_LENGTH]}___{hashlib.blake2s(pattern.encode()).hexdigest()[:16]}"


def read_destination(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read one day's result by its configured name, such as `my-shop.web.search_20240303`.

    A name without a day gives the latest.

    Raises:
        FileNotFoundError: If no such result is stored.
    """
    candidate_days = sorted(set(re.findall(r"(?=([0-9]{8}))", name)))
    for day in [*candidate_days, None]:
        with suppress(FileNotFoundError):
            pattern = name.replace(day, "{}") if day else name
            table = DayTable(spark, f"{database}.{table_name(pattern)}")
            if matches := [
                stored_day for stored_day in table.days() if day in (stored_day, None)
            ]:
                return (
                    table.read()
                    .filter(F.col("report_day") == matches[-1])
                    .drop("report_day")
                )
    raise FileNotFoundError(f"{database} holds no result named {name}")


def check_patterns(spark: SparkSession, rules: TrafficRules) -> None:
    """Raise `ValueError` unless Spark can compile both patterns."""
    query = "SELECT text RLIKE :hostname, text RLIKE :network FROM VALUES ('') AS probe(text)"
    try:
        spark.sql(
            query, args={"hostname": rules.hostname, "network": rules.network}
        ).collect()
    except PySparkException as error:
        raise ValueError(f"invalid pattern in {rules}") from error


def load_sites(
    deployments: DataFrame,
    database: str,
    sources: Mapping[str, str],
    queries: Mapping[str, str | None],
    day: str = "{}",
) -> Iterator[Site]:
    """Yield the name and configuration of each deployment, with its destination in `database`.

    A deployment is logged and skipped if its source or query is unknown, a pattern or its
    retention period is invalid, or another deployment has the same destination.

    Args:
        deployments: The deployments table, which can be of any size.
        database: The catalog database for the results.
        sources: Maps each `table_id` to the sessions' path, wildcard or catalog table.
        queries: Maps each `query_path` to a template file, or to None for the built-in report.
        day: The day used to detect duplicate destinations. By default, patterns are compared.
    """

    def build_config(site: Row) -> ReportConfig:
        if site.table_id not in sources or site.query_path not in queries:
            raise ValueError(f"{site.table_id} or {site.query_path} is unknown")
        if site.claims > 1:
            raise ValueError(f"{site.claimed} is another site's destination too")
        rules = TrafficRules(site.hostname, site.geonetworklocation)
        check_patterns(deployments.sparkSession, rules)
        table = f"{database}.{table_name(site.pattern)}"
        template = queries[site.query_path]
        return ReportConfig(
            sources[site.table_id], table, rules, site.total_days, template
        )

    sites = deployments.withColumns(
        {"pattern": destination(), "claimed": destination(day)}
    )
    for site in with_group_totals(
        sites, ["claimed"], claims=F.count("*")
    ).toLocalIterator():
        try:
            yield site.config_name, build_config(site)
        except ValueError as error:
            log.warning("skipping site %s: %s", site.config_name, error)
