"""Run custom SQL templates, which can reuse the search report's rules.

A template is a file containing a Spark SQL query. It references parameters as `:name` and the
following views as `IDENTIFIER(:name)`:

- `source`: all sessions, with `shard_day` added.
- `sessions`: sessions filtered by the `hostname` and `network` parameters, and limited to the
  shards of `date` if given. Each has a `session_id`, the join key for the next three views.
- `search_hits`: the hits of their searches, with `search`, `products`, `on_results`, `sku_clicked`
  and `bounce`.
- `purchases`: their `revenue` per parent `sku`.
- `records`: their `freq`, `click`, `bounce`, `clicked_skus` and `net_revenue` per `search`.
- `report`: their nested report, with `fullvisitorid`.

The SQL functions `fold_accents(text)`, `slug(phrase)`, `is_results_page(phrase, path)` and
`parent_sku(sku)` apply the same rules and accept any value except a lambda variable.

Setup statements, such as `CREATE OR REPLACE TEMPORARY FUNCTION`, may precede the query. Each must
be followed by a `-- next statement` line. Semicolons are not treated as statement separators.
"""

import re
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.config import DEFAULT_TRACKING, Tracking, TrafficRules
from searchtrail.days import parse_day
from searchtrail.functions.dates import shard_day
from searchtrail.functions.sql_rules import RULE_FUNCTIONS
from searchtrail.operators.purchases import purchases_by_sku
from searchtrail.operators.records import session_term_stats
from searchtrail.operators.report import search_kpis
from searchtrail.operators.searches import search_hits
from searchtrail.operators.traffic import eligible_sessions
from searchtrail.sources.sessions import scan_day
from searchtrail.sources.tables import DayTable
from searchtrail.workspace import snapshot

TEMPLATES_DIR = Path(__file__).parent / "templates"

_STATEMENT_SEPARATOR = re.compile(r"^[ \t]*-- next statement[ \t]*$", re.MULTILINE)
# Templates share the Spark session's function namespace, so set up and analyze one at a time.
_ANALYSIS_LOCK = Lock()


def run_template(
    sessions: DataFrame,
    template: str | Path,
    parameters: Mapping[str, object],
    tracking: Tracking = DEFAULT_TRACKING,
) -> DataFrame:
    """Run the query in the `template` file.

    Parameters are bound rather than interpolated, and a missing one raises immediately. Only the
    views and functions referenced in the SQL are created.
    """
    spark = sessions.sparkSession
    sql = Path(template).read_text(encoding="utf-8")
    *setup_statements, query = _STATEMENT_SEPARATOR.split(sql)
    factories = _build_view_factories(sessions, parameters, tracking)
    views = {
        name: factory()
        for name, factory in factories.items()
        if re.search(rf":{name}\b", sql)
    }
    view_names = {name: f"{name}_{uuid4().hex}" for name in views}
    udf_ddl = [
        statement for name, statement in RULE_FUNCTIONS.items() if name in sql.lower()
    ]
    with _ANALYSIS_LOCK, ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(view_names[name])
            cleanup.callback(spark.catalog.dropTempView, view_names[name])
        for statement in [*udf_ddl, *setup_statements]:
            spark.sql(statement)
        return spark.sql(query, args={**parameters, **view_names})


def _build_view_factories(
    source: DataFrame, parameters: Mapping[str, object], tracking: Tracking
) -> dict[str, Callable[[], DataFrame]]:
    @cache
    def get_sessions() -> DataFrame:
        if missing := {"hostname", "network"} - parameters.keys():
            raise ValueError(f"the template's views need the parameter {min(missing)}")
        rules = TrafficRules(parameters["hostname"], parameters["network"])
        day = parameters.get("date")
        shards = scan_day(source, day).drop("report_day") if day else source
        return _with_session_id(eligible_sessions(shards, rules))

    return {
        "source": lambda: source.withColumn("shard_day", shard_day("table_suffix")),
        "sessions": get_sessions,
        "search_hits": lambda: search_hits(get_sessions(), tracking),
        "purchases": lambda: purchases_by_sku(get_sessions(), tracking),
        "records": lambda: session_term_stats(get_sessions(), tracking),
        "report": lambda: search_kpis(get_sessions(), tracking, keep_visitor=True),
    }


def _with_session_id(sessions: DataFrame) -> DataFrame:
    """Add a `session_id` that is unique per row, even for duplicates, and stable across scans.

    File-backed rows use their file path and row index. Others get a generated ID and are persisted.
    """
    try:
        file_row_id = F.concat_ws(
            "/", F.xxhash64("_metadata.file_path"), "_metadata.row_index"
        )
        return sessions.withColumn("session_id", file_row_id)
    except AnalysisException:
        generated_id = F.monotonically_increasing_id().cast("string")
        return snapshot(sessions.withColumn("session_id", generated_id))


def store_result(result: DataFrame, destination: str, day: str) -> DayTable:
    """Write a result to the destination's partition for `day`, preserving its exact schema.

    Raises:
        ValueError: If the destination has different columns or types. Nothing is written.
    """
    parse_day(day)
    table = DayTable(result.sparkSession, destination, result.schema)
    table.write_day(result, day)
    return table


def materialize_query(
    sessions: DataFrame,
    template: str | Path,
    parameters: Mapping[str, object],
    destination: str,
    day: str,
) -> DayTable:
    """Run a template with `day` bound to `:date` and write the result to that day's partition."""
    result = run_template(sessions, template, {**parameters, "date": day})
    return store_result(result, destination, day)
