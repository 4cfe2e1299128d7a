"""Topics: keyed, partitioned logs of JSON events."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import LongType

from adtally.operators.ordering import with_group_row_numbers
from adtally.schemas import DEFAULT_TOPIC, RECORD_HEADERS, TEXT, TOPIC_RECORDS, struct
from adtally.session import cached
from adtally.sources.commits import Load, WriteConflict
from adtally.sources.location import Location

RECORDS = struct(TOPIC_RECORDS, RECORD_HEADERS)
DEFAULT_PARTITIONS = 12

# Published records also store the topic's partition count and the load that wrote them.
_PUBLISHED_RECORDS = struct(
    RECORDS, partitions=LongType(), load_name=TEXT, batch_no=LongType()
)


class Source(Protocol):
    """A source of records for a worker to consume."""

    name: str

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def stream(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Stream records from ``start_offsets``. Partitions not listed there start at their earliest record."""


class Topic(Source, Protocol):
    """A source that the gateway can publish to."""

    def publish(
        self, records: DataFrame, order_by: Sequence[str], load: Load | None = None
    ) -> int:
        """Append rows of ``record_key``, ``payload`` and ``appended_at``, and return the number published."""


class RecordFiles:
    """The records of one topic in a Parquet file or directory, such as a broker archive."""

    def __init__(self, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    def read(self) -> DataFrame:
        records = self.spark.read.schema(RECORDS).parquet(
            self.path, recursiveFileLookup=True
        )
        return records.filter(col("topic") == self.name)

    def stream(self, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        records = self.spark.readStream.schema(RECORDS).parquet(
            pattern, recursiveFileLookup=True
        )
        return records.filter(
            (col("topic") == self.name) & is_at_or_after_offsets(start_offsets or {})
        )


class FolderTopic(RecordFiles):
    """A writable, file-backed topic for environments without a broker.

    All state is stored in the files. Each publish adds one directory with an atomic rename, and a load that was
    already published is skipped. Only one publisher at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        super().__init__(spark, f"{path}/{name}", name)
        self.partitions = partitions
        self._folder = Location(spark, self.path)
        self._folder.make_folder()

    def end_offsets(self) -> dict[int, int]:
        """Return the exclusive end offset of each non-empty partition."""
        return {row.partition_id: row.end for row in self._summary()}

    def publish(
        self, records: DataFrame, order_by: Sequence[str], load: Load | None = None
    ) -> int:
        """Append records, partitioning by key and assigning offsets in ``order_by`` order within each partition.

        A topic partition is only a column here, so many tasks can sort and write a hot campaign in parallel.
        """
        stats = self._summary(load)
        if any(row.has_load for row in stats):
            return 0
        partitions = next(
            (row.partitions for row in stats if row.partitions), self.partitions
        )
        partition = pmod(xxhash64("record_key"), partitions)
        starts = {row.partition_id: row.end for row in stats}
        columns = [
            name for name in records.columns if name in (*RECORDS.names, *order_by)
        ]
        keyed_df = records.select(*columns).withColumns(
            {"topic": lit(self.name), "partition_id": partition}
        )
        # Cache because sorting reads its input twice (first to sample it) and payloads are expensive to compute.
        with cached(keyed_df):
            numbered_df, ends = with_group_row_numbers(
                keyed_df, "partition_id", order_by, "record_offset", starts
            )
        if count := sum(ends.values()) - sum(starts.values()):
            name, batch_no = load or (None, None)
            metadata_cols = {
                "partitions": lit(partitions),
                "load_name": lit(name),
                "batch_no": lit(batch_no),
            }
            staging_dir = self._folder.new_child("_staged-")
            numbered_df.withColumns(metadata_cols).to(_PUBLISHED_RECORDS).write.parquet(
                staging_dir.path
            )
            # Publishers that started from the same offsets rename to the same path, so only one of them succeeds.
            if not staging_dir.claim(
                self._folder / f"from-{sum(starts.values()):020d}"
            ):
                staging_dir.delete()
                raise WriteConflict(f"another job has written to {self.path} meanwhile")
        return count

    def _summary(self, load: Load | None = None) -> list[Row]:
        """Return, per partition, its end offset, the topic's partition count, and whether it contains ``load``."""
        has_load = (
            (col("load_name") == load.name) & (col("batch_no") >= load.batch_no)
            if load
            else lit(False)
        )
        return (
            self.spark.read.schema(_PUBLISHED_RECORDS)
            .parquet(self.path, recursiveFileLookup=True)
            .filter(col("topic") == self.name)
            .groupBy("partition_id")
            .agg(
                (F.max("record_offset") + 1).alias("end"),
                F.max("partitions").alias("partitions"),
                bool_or(has_load).alias("has_load"),
            )
            .collect()
        )


def is_at_or_after_offsets(offsets: Mapping[int, int]) -> Column:
    """Match records at or after their partition's offset, using simple comparisons to allow predicate pushdown."""
    if not offsets:
        return lit(True)
    predicates = [
        f"(partition_id = {part}L AND record_offset >= {offset}L)"
        for part, offset in offsets.items()
    ]
    return expr(" OR ".join(predicates)) | ~col("partition_id").isin(*offsets)
