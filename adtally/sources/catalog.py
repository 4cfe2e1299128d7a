"""Fact and rollup tables registered in the Spark SQL catalog, so they can be queried by name.

Both are plain Parquet tables partitioned by date. Each load is staged before its files are moved into the table, so
a retry resumes an interrupted load without duplicating data. Compaction rewrites a partition into a new directory and
updates the partition location, which is atomic for readers. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.operators.rollup import collapse, daily_rollup, cast_amounts_to_double
from adtally.session import run_concurrently
from adtally.sources.commits import Load
from adtally.sources.location import Location, OwnFolder

# Table name -> (schema, sort columns within each date partition).
TABLES = {
    "ad_events": (schemas.FACTS, ("campaign_id", "event_type")),
    "campaign_daily": (schemas.DAILY_DELTAS, ("campaign_id",)),
}


class Database:
    """A catalog database with both tables. A partition's current files are in its highest-numbered subdirectory."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = "`{}`".format(name.replace("`", "``"))
        self.location = Location(spark, location).qualified()
        self._fact_count: int | None = None

    def create(self) -> None:
        """Create the database and tables if they do not exist, and register the partitions found in storage.

        This is idempotent, so it is safe to run on every deploy.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quoted(self.location)}"
        )
        for table, (schema, _) in TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name}.{table} ({schema.toDDL()})"
                f" USING parquet PARTITIONED BY (event_date) LOCATION {_quoted(self.location / table)}"
            )
            self._register(table, (self.location / table).names())

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def rollup(self) -> DataFrame:
        """Read the rollup table with spend cast to an exact decimal."""
        return self.read("campaign_daily").to(schemas.ROLLUP)

    def store(self, facts: DataFrame, load_id: Load) -> int:
        """Append facts and their daily rollup, idempotently per load ID. Return the number of facts added."""
        initial_count, self._fact_count = self.fact_count(), None
        is_new, _ = run_concurrently(
            self.spark,
            lambda: self.insert("ad_events", facts, load_id),
            lambda: self.insert(
                "campaign_daily", cast_amounts_to_double(daily_rollup(facts)), load_id
            ),
        )
        if is_new:
            self._fact_count = initial_count + facts.count()
        return self.fact_count() - initial_count

    def fact_count(self) -> int:
        """Return the fact row count, which is cached on first use and updated by :meth:`store`."""
        if self._fact_count is None:
            self._fact_count = self.read("ad_events").count()
        return self._fact_count

    def insert(self, table: str, df: DataFrame, load_id: Load) -> bool:
        """Append rows to a table as is, idempotently per load ID. Return whether the load was new."""
        # The directory remains after its files are moved, as a marker for the load.
        load_dir = self.location / f"loads/{table}/{load_id.folder_name}"
        is_new = not load_dir.exists() and self._write(table, df).claim(load_dir)
        partitions = load_dir.names()
        self._register(table, partitions)
        for partition in partitions:
            target_dir = self._folder(table, partition)
            for file in (load_dir / partition).names():
                (load_dir / f"{partition}/{file}").move_to(target_dir / file)
        self.spark.catalog.refreshTable(f"{self.name}.{table}")
        return is_new

    def compact(self) -> dict[str, int]:
        """Compact partitions with new rows since their last compaction. Return the number compacted per table.

        Facts are merged into a few sorted files, and the rollup into one row per date and campaign. Totals are preserved.
        """
        partition_counts = run_concurrently(
            self.spark, *(partial(self._compact, table) for table in TABLES)
        )
        return dict(zip(TABLES, partition_counts, strict=True))

    def _compact(self, table: str) -> int:
        def is_compacted(folder: Location) -> bool:
            return (folder / "_files.json").exists() and (
                folder / "_files.json"
            ).read_json() == len(folder.names())

        partitions = [
            name
            for name in (self.location / table).names()
            if not is_compacted(self._folder(table, name))
        ]
        if not partitions:
            return 0
        df = (
            cast_amounts_to_double(collapse(self.rollup()))
            if table == "campaign_daily"
            else self.read(table)
        )
        staging_dir = self._write(
            table,
            df.filter(
                f"event_date IN ({', '.join(map(_partition_date_literal, partitions))})"
            ),
        )
        for partition in staging_dir.names():
            (staging_dir / f"{partition}/_files.json").write_json(
                len((staging_dir / partition).names())
            )
            (staging_dir / partition).move_to(self._folder(table, partition, ahead=1))
        self._register(table, partitions)
        staging_dir.delete()
        return len(partitions)

    def _write(self, table: str, df: DataFrame) -> OwnFolder:
        schema, sort_cols = TABLES[table]
        folder = (self.location / f"loads/{table}").new_child("writing-")
        rebalanced_df = (
            df.select(*schema.names).to(schema).hint("rebalance", "event_date")
        )
        rebalanced_df.sortWithinPartitions("event_date", *sort_cols).write.parquet(
            folder.path, partitionBy="event_date"
        )
        return folder

    def _folder(self, table: str, partition: str, ahead: int = 0) -> Location:
        partition_dir = self.location / f"{table}/{partition}"
        return (
            partition_dir / f"{int(max(partition_dir.names(), default=0)) + ahead:06d}"
        )

    def _register(self, table: str, partitions: Sequence[str]) -> None:
        """Add partitions to the catalog and set each one's location to its latest version directory."""
        locations = {
            f"PARTITION (event_date = {_partition_date_literal(p)})": self._folder(
                table, p
            )
            for p in partitions
        }
        if locations:
            add_clauses = " ".join(
                f"{spec} LOCATION {_quoted(location)}"
                for spec, location in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table} ADD IF NOT EXISTS {add_clauses}"
            )
        for spec, location in locations.items():
            location.make_folder()
            if int(location.name):
                self.spark.sql(
                    f"ALTER TABLE {self.name}.{table} {spec} SET LOCATION {_quoted(location)}"
                )


def _partition_date_literal(day_folder: str) -> str:
    return f"DATE '{date.fromisoformat(day_folder.removeprefix('event_date='))}'"


def _quoted(location: Location) -> str:
    return "'{}'".format(location.path.replace("\\", "\\\\").replace("'", "\\'"))
