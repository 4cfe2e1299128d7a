"""Fact and daily rollup tables in an external SQL database, accessed over JDBC."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby, pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_date, unix_seconds
from pyspark.sql.types import StructType

from adtally.functions.json_values import json_literal
from adtally.operators.projection import block_filter_pushdown
from adtally.operators.rollup import (
    daily_rollup,
    filter_by_campaign_and_date,
    report_from_rollup,
)
from adtally.schemas import DATE, FACTS, INT, LONG, ROLLUP, TEXT, struct
from adtally.session import is_local
from adtally.sources.commits import Load

# Config prefix for the external database. Keys other than url, table and connections are passed as JDBC options.
EXPORT_SETTINGS = "spark.adtally.export."

# The ledger tracks committed inserts, with one row per load, date and hash bucket (``part``).
_LEDGER_SCHEMA = struct(load_name=TEXT, batch_no=LONG, event_date=DATE, part=INT)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table with an ``event_date`` column. ``options`` holds Spark JDBC options, such as the password."""

    url: str
    table: str = "ad_events"
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    transaction_rows: int = 1_000_000
    schema: StructType = field(default_factory=lambda: FACTS, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, **given: str | None
    ) -> "JdbcTable | None":
        """Build a table from ``spark.adtally.export.*`` config and keyword overrides. Return None if no URL is set."""
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(EXPORT_SETTINGS): value
            for key, value in settings
            if key.startswith(EXPORT_SETTINGS)
        }
        options |= {name: value for name, value in given.items() if value}
        url = options.pop("url", None)
        table = options.pop("table", cls.table)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, table, options, connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "JdbcTable":
        """Use an embedded Derby database in a local directory. Local mode only, as other processes cannot access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"on a cluster, name the external database in {EXPORT_SETTINGS}url"
            )
        # Derby interprets a name starting with two slashes as a server address.
        folder = folder.removeprefix("file://").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(f"jdbc:derby:{folder}/database;create=true")

    def beside(self, table: str, schema: StructType, varchar_col: str) -> "JdbcTable":
        """Return another table in the same database, ensuring ``varchar_col`` can be used in SQL comparisons."""
        # Derby stores unbounded strings as CLOBs, which do not support comparison.
        type_options = (
            {"createTableColumnTypes": f"{varchar_col} VARCHAR(32672)"}
            if "jdbc:derby:" in self.url
            else {}
        )
        return replace(
            self, table=table, schema=schema, options=self.options | type_options
        )

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        self._insert(spark.range(0).select().to(self.schema), self.table)

    def append(self, rows: DataFrame, load: Load | None = None) -> int:
        """Insert rows one day at a time, creating the table if needed. Return the number of rows inserted.

        Each task commits independently, so a task retried after executor loss can insert duplicates. Rows are
        therefore staged a few days at a time and copied to the target only if the staged row count matches. Each day
        is copied in transactions of about ``transaction_rows`` rows. Each transaction is recorded under ``load`` in a
        ledger table, so retrying the same load with the same rows resumes it without inserting duplicates.
        """
        spark = rows.sparkSession
        rows = rows.select(*self.schema.names)
        self.create(spark)
        counts = dict(sorted(rows.groupBy("event_date").count().collect()))
        parts_per_day = {
            str(day): math.ceil(count / self.transaction_rows)
            for day, count in counts.items()
        }
        part_count = json_literal(parts_per_day, "map<string,int>")[
            col("event_date").cast("string")
        ]
        rows = rows.withColumn("part", pmod(F.hash(*self.schema.names), part_count))
        committed = self._moved(spark, load) if load else set()
        chunk_size = self.connections * self.transaction_rows
        chunk_ids = {
            day: total // chunk_size
            for day, total in zip(counts, accumulate(counts.values()), strict=True)
        }
        pending = [
            (day, part)
            for day in counts
            for part in range(parts_per_day[str(day)])
            if (day, part) not in committed
        ]
        rows_written = 0
        for _, (*chunk,) in groupby(pending, lambda day_part: chunk_ids[day_part[0]]):
            days = sorted({day for day, _ in chunk})
            with self._staged(
                rows.filter(col("event_date").isin(days)), sum(map(counts.get, days))
            ) as staging:
                rows_written += self._move(spark, staging, chunk, load)
        return rows_written

    def day_counts(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> dict[date, int]:
        """Return row counts per day, computed in the database and optionally limited to ``days``."""
        return {day: row_count for day, _, _, row_count in self._spans(spark, days)}

    def read(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the given days (all by default) in parallel, with one time range per connection.

        Partition bounds are based on daily row counts to avoid skew. Spark's built-in JDBC partitioning uses
        equal-width ranges, so one outlier timestamp would put all other rows in a single task.
        """
        time_col = self._quoted(spark, self._time_column)
        day_filter = self._on_days(spark, days)
        bounds = _compute_partition_bounds(
            [stats[1:] for stats in self._spans(spark, days)], self.connections
        )
        sql_bounds = sorted(
            {
                f"'{bound if self._time_column == 'event_time' else bound.date()}'"
                for bound in bounds
            }
        )
        predicates = [
            " AND ".join(
                filter(
                    None,
                    [
                        day_filter,
                        low and f"{time_col} >= {low}",
                        high and f"{time_col} < {high}",
                    ],
                )
            )
            for low, high in pairwise([None, *sql_bounds, None])
        ]
        return self._load(spark, self.table, predicates)

    @property
    def _time_column(self) -> str:
        return "event_time" if "event_time" in self.schema.names else "event_date"

    @property
    def _ledger(self) -> "JdbcTable":
        return self.beside(f"{self.table}_loads", _LEDGER_SCHEMA, "load_name")

    def _spans(
        self, spark: SparkSession, days: Sequence[date] | None
    ) -> list[tuple[date, int, int, int]]:
        """Return ``(date, min epoch second, max epoch second, row count)`` for each day."""
        time_col = self._quoted(spark, self._time_column)
        date_col = self._quoted(spark, "event_date")
        stats_query = (
            f"SELECT {date_col}, min({time_col}) AS lo, max({time_col}) AS hi, count(*) AS n"
            f" FROM {self.table} WHERE {self._on_days(spark, days)} GROUP BY {date_col}"
        )
        stats_df = self._load(spark, f"({stats_query}) per_day").toDF(
            "day", "first", "last", "rows"
        )
        epoch_bounds = (
            (
                unix_seconds(bound)
                if self._time_column == "event_time"
                else unix_date(bound).cast("long") * 86_400
            )
            for bound in ("first", "last")
        )
        return stats_df.select("day", *epoch_bounds, col("rows").cast("long")).collect()

    def _on_days(self, spark: SparkSession, days: Sequence[date] | None) -> str:
        if not days:
            return "1 = 1" if days is None else "1 = 0"
        return "{} IN ({})".format(
            self._quoted(spark, "event_date"), ", ".join(f"'{day}'" for day in days)
        )

    def _moved(self, spark: SparkSession, load: Load) -> set[tuple[date, int]]:
        self._ledger.create(spark)
        ledger_df = self._load(spark, self._ledger.table).filter(
            col("batch_no") == load.batch_no
        )
        load_entries = ledger_df.filter(col("load_name") == load.name).collect()
        return {(day, part) for name, _, day, part in load_entries if name == load.name}

    @contextmanager
    def _staged(
        self, rows: DataFrame, expected_count: int, max_attempts: int = 3
    ) -> Iterator[str]:
        """Write rows to a new staging table, verify the row count and yield its name. The table is dropped on exit."""
        spark = rows.sparkSession
        for _ in range(max_attempts):
            suffix = uuid.uuid4().hex[:12]
            staging = f"{self.table}_{suffix}"
            self._insert(rows.limit(0), staging)
            with self._connection(spark) as connection:
                statement = connection.createStatement()
                try:
                    self._insert(rows.repartition(self.connections), staging)
                    count_result = statement.executeQuery(
                        f"SELECT count(*) FROM {staging}"
                    )
                    if (
                        count_result.next()
                        and count_result.getLong(1) == expected_count
                    ):
                        index_cols = ", ".join(
                            self._quoted(spark, name) for name in ("event_date", "part")
                        )
                        statement.execute(
                            f"CREATE INDEX parts_{suffix} ON {staging} ({index_cols})"
                        )
                        yield staging
                        return
                finally:
                    statement.execute(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"{max_attempts} attempts to stage rows for {self.table} all stored a wrong number"
        )

    def _move(
        self,
        spark: SparkSession,
        staging: str,
        parts: Sequence[tuple[date, int]],
        load: Load | None,
    ) -> int:
        columns = ", ".join(self._quoted(spark, name) for name in self.schema.names)
        predicate = " AND ".join(
            f"{self._quoted(spark, name)} = ?" for name in ("event_date", "part")
        )
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            insert_stmt = connection.prepareStatement(
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging} WHERE {predicate}"
            )
            ledger_stmt = load and connection.prepareStatement(
                f"INSERT INTO {self._ledger.table} VALUES (?, ?, ?, ?)"
            )
            rows_written = 0
            try:
                for day, part in parts:
                    sql_date = spark._jvm.java.sql.Date.valueOf(str(day))
                    rows_written += _execute(insert_stmt, sql_date, part)
                    if load:
                        _execute(ledger_stmt, *load, sql_date, part)
                    connection.commit()
            finally:
                connection.rollback()
        return rows_written

    def _insert(self, rows: DataFrame, table: str) -> None:
        rows.write.jdbc(
            self.url,
            table,
            "append",
            self.options | {"batchsize": str(self.batch_size)},
        )

    def _load(
        self, spark: SparkSession, table: str, ranges: list[str] | None = None
    ) -> DataFrame:
        options = self.options | {"fetchsize": str(self.batch_size)}
        return spark.read.jdbc(self.url, table, predicates=ranges, properties=options)

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


class ExternalDatabase:
    """A JDBC fact table and its daily rollup table in the same database."""

    def __init__(
        self,
        spark: SparkSession,
        facts: JdbcTable,
        rollup_table: str = "campaign_daily",
    ):
        self.spark = spark
        self.facts = facts
        self.rollup = facts.beside(rollup_table, ROLLUP, "campaign_id")
        self._fact_count: int | None = None

    def create(self) -> None:
        self.facts.create(self.spark)
        self.rollup.create(self.spark)

    def store(self, facts: DataFrame, load: Load) -> int:
        """Append facts and their daily rollup, idempotently per load ID. Return the number of facts added."""
        initial_count, self._fact_count = self.fact_count(), None
        rows_written = self.facts.append(facts, load)
        self.rollup.append(daily_rollup(facts), load)
        self._fact_count = initial_count + rows_written
        return rows_written

    def fact_count(self) -> int:
        """Return the fact row count, which is cached on first use and updated by :meth:`store`."""
        if self._fact_count is None:
            self._fact_count = sum(self.facts.day_counts(self.spark).values())
        return self._fact_count

    def matching_rollup(
        self, campaign: str | None, date_from: date | None, date_to: date | None
    ) -> DataFrame:
        """Read the rollup with the campaign and date filters pushed down to the database.

        The database collation may ignore case or trailing spaces, so the campaign filter is reapplied in Spark.
        """
        return filter_by_campaign_and_date(
            block_filter_pushdown(
                filter_by_campaign_and_date(
                    self.rollup.read(self.spark), campaign, date_from, date_to
                )
            ),
            campaign,
        )

    def report(
        self,
        campaign: str | None = None,
        date_from: date | None = None,
        date_to: date | None = None,
    ) -> DataFrame:
        """Build the campaign report from the rollup. This operation is read-only."""
        return report_from_rollup(
            self.matching_rollup(campaign, date_from, date_to).to(ROLLUP)
        )


def _execute(statement: Any, *values: Any) -> int:
    for position, value in enumerate(values, 1):
        statement.setObject(position, value)
    return statement.executeUpdate()


def _compute_partition_bounds(
    time_ranges: Sequence[tuple[int, int, int]], parts: int
) -> list[datetime]:
    """Return timestamps that split ``(min second, max second, row count)`` ranges into similarly sized partitions."""
    total_rows = sum(row_count for _, _, row_count in time_ranges)
    split_offsets = [total_rows * part / parts for part in range(1, parts)]
    bound_seconds, preceding_rows = set(), 0
    for start, end, row_count in sorted(time_ranges):
        fractions = ((offset - preceding_rows) / row_count for offset in split_offsets)
        bound_seconds.update(
            int(start + (end - start) * fraction)
            for fraction in fractions
            if 0 <= fraction < 1
        )
        preceding_rows += row_count
    return [
        datetime(1970, 1, 1) + timedelta(seconds=second)
        for second in sorted(bound_seconds)
    ]
