"""Result tables: managed, partitioned Parquet tables in the Spark session's catalog.

The catalog manages the files. Jobs modify tables and partitions by name, never by path, and they
reject any table that this library did not create.

Each table's directory sits under its database directory and includes schema metadata. A later
application can therefore re-register it, even with a non-persistent catalog like Spark's default.
"""

import json
import re
from collections.abc import Collection, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchtrail.days import current_day, parse_day
from searchtrail.sources.folders import Folder

_OWNER_PROPERTY = "searchtrail.owned"
_LAYOUT_MARKER = "_searchtrail_layout"
_FINISHED_MARKER = "_finished"

Partition = tuple[str, ...]


class Table:
    """A catalog table, created on first use along with its database if needed.

    Args:
        spark: The Spark session.
        name: The table name, optionally qualified with its database.
        schema: The full schema, as a StructType or DDL string; None to use the stored schema.
        partition_by: The partition columns. Values contain only letters, digits and hyphens.
        max_page_rows: The maximum rows per Parquet page, the unit that a filter can skip.

    Raises:
        ValueError: If the stored table has a different schema or was not created by this library.
        FileNotFoundError: If there is neither a schema nor a stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str | None,
        partition_by: Sequence[str] = (),
        max_page_rows: int = 20_000,
    ) -> None:
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        self.spark = spark
        self.name = name
        self.partition_by = tuple(partition_by)
        state = self._catalog_state()
        self._folder = self._locate()
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        stored_schema = self._stored_schema(declared_schema)
        if state is None:
            self._create(stored_schema or declared_schema, max_page_rows)
        if not stored_schema:
            layout = {
                "schema": declared_schema.jsonValue(),
                "partition_by": self.partition_by,
            }
            self._folder.note(_LAYOUT_MARKER, json.dumps(layout))
        if state != "attached":
            self._attach()
        self.columns = spark.table(name).columns

    def _locate(self) -> Folder:
        database, _, table = self.name.lower().rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        # Creating a managed table requires an empty default location, so use a sibling directory.
        return Folder(self.spark, f"{location.rstrip('/')}/{table}.data")

    def _stored_schema(self, declared_schema: StructType | None) -> StructType | None:
        """Read the schema from the layout marker and validate it against the declared schema."""
        marker = self._folder.read_note(_LAYOUT_MARKER)
        if marker is None:
            if any(
                not name.startswith(_LAYOUT_MARKER) for name in self._folder.names()
            ):
                raise ValueError(
                    f"{self._folder.path} exists and was not created by searchtrail"
                )
            if declared_schema is None:
                raise FileNotFoundError(f"there is no table {self.name}")
            return None
        layout = json.loads(marker)
        stored_schema = StructType.fromJson(layout["schema"])
        schema_diff = {*map(StructField.simpleString, stored_schema)}
        schema_diff ^= {
            *map(StructField.simpleString, declared_schema or stored_schema)
        }
        if schema_diff or tuple(layout["partition_by"]) != self.partition_by:
            raise ValueError(
                f"{self.name} is stored with other columns ({', '.join(sorted(schema_diff))}); "
                "store the new ones in a table of their own"
            )
        return stored_schema

    def _create(self, schema: StructType, max_page_rows: int) -> None:
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic', parquet.page.row.count.limit {max_page_rows})
                {partition_ddl} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'created')"""
        )

    def _attach(self) -> None:
        alter = f"ALTER TABLE {self.name}"
        self.spark.sql(f"{alter} SET LOCATION :folder", {"folder": self._folder.path})
        if self.partition_by and self._folder.count("*=*"):
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.sql(f"{alter} SET TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'attached')")

    def _catalog_state(self) -> str | None:
        """Return the table's registration state, or None if it is not in the catalog."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        prop = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_OWNER_PROPERTY}')"
        ).first()
        if prop.value not in ("created", "attached"):
            raise ValueError(f"{self.name} exists and was not created by searchtrail")
        return prop.value

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other Spark sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that match the partition values in `df`."""
        stored_df = self.read()
        for column in set(self.partition_by).intersection(df.columns):
            values = [value for (value,) in df.select(column).distinct().collect()]
            stored_df = stored_df.filter(F.col(column).isin(values))
        return stored_df

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose `key` is not already in their partition."""
        new_df = df.join(self.read_touched(df).select(*key), list(key), "left_anti")
        self._arranged(new_df).write.insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark stages the new files and swaps partitions only when every task has succeeded, so a
        run that fails before then leaves the old rows in place.
        """
        self._arranged(df).write.insertInto(self.name, overwrite=True)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(*[f"`{name.replace('`', '``')}`" for name in self.columns])

    def partitions(self) -> list[Partition]:
        """List partition values using only catalog metadata."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [tuple(re.findall(r"=([^/]*)", row.partition)) for row in rows]

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        """Register empty partitions; existing partitions keep their rows."""
        if partitions:
            clauses = " ".join(map(self._clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions and their data, ignoring any that do not exist."""
        if partitions:
            clauses = ", ".join(map(self._clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate for rows in `partitions`; the scan prunes all other partitions."""
        return F.concat_ws("/", *self.partition_by).isin(
            ["/".join(p) for p in partitions]
        )

    def _clause(self, partition: Partition) -> str:
        if not all(re.fullmatch(r"[\w+-]+", value) for value in partition):
            raise ValueError(f"{partition!r} does not name a partition")
        pairs = zip(self.partition_by, partition, strict=True)
        return (
            "PARTITION ("
            + ", ".join(f"{name} = '{value}'" for name, value in pairs)
            + ")"
        )


class VersionedTable(Table):
    """A table for data that cannot be rebuilt, so each `part` stays available during an overwrite.

    A partition's new version is written before the old one is dropped. Readers see the latest
    version of each partition, regardless of where a run was interrupted.
    """

    def __init__(self, spark: SparkSession, name: str, columns: str, part: str) -> None:
        super().__init__(spark, name, f"{columns}, version bigint", [part, "version"])

    def _current(self) -> set[Partition]:
        return set(dict(sorted(self.partitions(), key=lambda p: int(p[1]))).items())

    def read(self) -> DataFrame:
        return super().read().filter(self.is_in(self._current())).drop("version")

    def overwrite(self, df: DataFrame, parts: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and empty any others listed in `parts`."""
        version = 1 + max((int(version) for _, version in self.partitions()), default=0)
        super().overwrite(df.withColumn("version", F.lit(version)))
        self.add_partitions([(part, str(version)) for part in parts])
        self.drop_old_versions()

    def drop_old_versions(self) -> None:
        """Drop superseded versions, including those left by an interrupted run."""
        self.drop_partitions(set(self.partitions()) - self._current())


class DayTable(Table):
    """A result table partitioned by `report_day`. An empty result is stored as an empty partition.

    A day is complete once its partition has a completion marker with a matching file count. Spark
    swaps a partition by deleting and renaming, so an interrupted run can leave a day without the
    marker or with missing files. Such a day is neither listed nor read.

    `schema` lists only the result columns; `report_day` is added automatically.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> None:
        day_field = StructField("report_day", StringType())
        if schema and day_field.name in map(str.lower, schema.names):
            raise ValueError(
                f"a result cannot have a column {day_field.name} of its own"
            )
        super().__init__(
            spark, name, schema and StructType([*schema, day_field]), [day_field.name]
        )

    def built_on(self) -> dict[str, date]:
        """Map each completed day, in ascending order, to the date of the run that wrote it."""
        build_dates = {}
        for day in self.started_days():
            marker = json.loads(
                self._folder.read_note(f"{_partition_dir(day)}/{_FINISHED_MARKER}")
                or "{}"
            )
            if marker and marker["files"] == self._count_files(day):
                build_dates[day] = date.fromisoformat(marker["built_on"])
        return build_dates

    def days(self) -> list[str]:
        """List the completed days in ascending order."""
        return list(self.built_on())

    def started_days(self) -> list[str]:
        """List the days that have a partition, complete or not, in ascending order."""
        return sorted(day for (day,) in self.partitions())

    def read(self) -> DataFrame:
        return super().read().filter(F.col("report_day").isin(self.days()))

    def replace_days(
        self, df: DataFrame, days: Collection[str], today: date | None = None
    ) -> None:
        """Overwrite the partitions for `days` with `df`; a day without rows becomes empty."""
        if len(days) > 1:
            # Coalesce each small day into one file, and split large days across tasks.
            df = df.hint("rebalance", "report_day")
        old_files = {day: self._folder.names(_partition_dir(day)) for day in days}
        self.overwrite(df)
        # Overwritten partitions get new file names, so an unchanged listing means no new rows.
        empty_days = [
            day
            for day in days
            if self._folder.names(_partition_dir(day)) == old_files[day]
        ]
        self.add_partitions([(day,) for day in empty_days if old_files[day]])
        self.drop_days([day for day in empty_days if old_files[day]])
        self.add_partitions([(day,) for day in empty_days])
        for day in days:
            marker = {
                "built_on": str(today or current_day()),
                "files": self._count_files(day),
            }
            self._folder.note(
                f"{_partition_dir(day)}/{_FINISHED_MARKER}", json.dumps(marker)
            )

    def write_day(self, df: DataFrame, day: str, *, replace: bool = True) -> None:
        """Write `df` to the `day` partition. If `replace` is false, fail on a completed day."""
        parse_day(day)
        if not replace and day in self.days():
            raise FileExistsError(f"{self.name} already holds {day}")
        self.replace_days(df.withColumn("report_day", F.lit(day)), [day])

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the partitions for `days` and their data, ignoring any that do not exist."""
        self.drop_partitions([(day,) for day in days])

    def _count_files(self, day: str) -> int:
        return self._folder.count(f"{_partition_dir(day)}/*.parquet")


def _partition_dir(day: str) -> str:
    return f"report_day={day}"
