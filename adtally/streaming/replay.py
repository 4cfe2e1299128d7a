"""Replay stored rows through a streaming job for backfills and recovery testing."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, monotonically_increasing_id

from adtally.sources.commits import Load
from adtally.sources.dataset import ensure_min_parallelism
from adtally.sources.location import Location, create_scratch_dir
from adtally.streaming.job import StreamJob

# A Parquet row group cannot be split across tasks, and at the default size it holds a million records or more.
_ROW_GROUP_BYTES = 4 * 2**20


class RehearsedCrash(Exception):
    """Failure injected to test recovery."""


class Replay:
    """Replays a DataFrame as a file stream, moving each batch into the source directory with a single rename.

    ``batches`` is either a batch count, with rows assigned round-robin, or a column of zero-based batch indexes.
    """

    def __init__(self, rows: DataFrame, batches: int | Column = 3):
        spark = rows.sparkSession
        scratch_dir = Location(spark, create_scratch_dir(spark))
        staging_dir = scratch_dir / "held"
        self._arrived = scratch_dir / "arrived"
        self._arrived.make_folder()
        batch_index = (
            monotonically_increasing_id() % batches
            if isinstance(batches, int)
            else batches
        )
        batched_df = rows.withColumn("wave", format_string("%09d", batch_index))
        writer = ensure_min_parallelism(batched_df).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(staging_dir.path, partitionBy="wave")
        self._waiting = [staging_dir / name for name in staging_dir.names()]
        max_files = max(
            (len(batch_dir.names()) for batch_dir in self._waiting), default=1
        )
        reader = spark.readStream.schema(rows.schema).option(
            "maxFilesPerTrigger", max_files
        )
        self.stream = reader.parquet(self._arrived.path, recursiveFileLookup=True)

    def release(self, num_batches: int | None = None) -> None:
        """Move the next ``num_batches`` pending batches (default: all) into the source directory."""
        for batch_dir in self._waiting[:num_batches]:
            batch_dir.move_to(self._arrived / batch_dir.name)
        del self._waiting[:num_batches]

    def through(self, job: StreamJob, num_batches: int | None = None) -> int:
        """Run a job on the next ``num_batches`` micro-batches (default: all) and return the number of rows written."""
        self.release(num_batches)
        return job.drain()

    def through_restart(self, job: StreamJob) -> int:
        """Run a job on the first batch, then restart it from its checkpoint to process the rest."""
        return self.through(job, 1) + self.through(job)

    def through_crash(self, job: StreamJob) -> None:
        """Crash a job between writing a batch and committing its checkpoint, then restart it.

        The crash occurs on the second batch, or on the first if there is only one.
        """

        def write_and_fail(batch: DataFrame, load_id: Load) -> int:
            job.sink(batch, load_id)
            raise RehearsedCrash

        if len(self._waiting) > 1:
            self.through(job, 1)
        try:
            self.through(replace(job, sink=write_and_fail), 1)
        except StreamingQueryException as exc:
            if f"{__name__}.{RehearsedCrash.__name__}" not in str(exc):
                raise
        self.through(job)
