"""Write a stream to tables with exactly-once semantics per batch."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.jobs.compaction import Combine, merge_small_writes
from adtally.sources.commits import CommitLog, Load
from adtally.sources.location import Location
from adtally.sources.slices import iter_ordered_slices
from adtally.sources.table import Table

# Writes one batch under the given load id and returns the number of rows written.
Sink = Callable[[DataFrame, Load], int]

IDLE_TRIGGER_INTERVAL = "1 second"
_POLL_SECONDS = 0.02


class StopRequested(Exception):
    """Raised to abort a batch that started after a stop request. The batch is replayed on restart."""


@dataclass
class StreamJob:
    """A stream, the sink for its batches, and its checkpoint directory.

    Spark commits the checkpoint only after the sink returns, and replays the batch after a crash.
    Each batch has a :class:`Load`, which tables use to skip batches they have already committed.

    ``tables`` maps each table the sink appends to, to an optional function for combining its rows. Their small writes
    are compacted between batches. ``batch_limit`` requires a stream of topic records: each Spark micro-batch is split,
    in offset order, into batches of at most that many records.
    """

    stream: DataFrame
    sink: Sink
    progress_dir: str
    tables: Mapping[Table, Combine | None] = field(default_factory=dict)
    batch_limit: int | None = None

    def __post_init__(self) -> None:
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError("a batch limit must be at least 1")
        self.rows_written = 0
        self._last_begun = -1
        self._stopping = threading.Event()
        self._cuts = CommitLog(
            Location(self.stream.sparkSession, f"{self.progress_dir}/cuts")
        )

    def drain(self) -> int:
        """Process all available data, then stop and return the number of rows written."""
        self._start(availableNow=True).awaitTermination()
        return self.rows_written

    def start(self, interval: str = IDLE_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query in the background, triggering once per ``interval``."""
        return self._start(processingTime=interval)

    def stop(self, query: StreamingQuery) -> int:
        """Wait for the in-flight batch to finish, then stop and return the number of rows written."""
        self._stopping.set()
        while query.isActive and _last_completed_batch_id(query) < self._last_begun:
            time.sleep(_POLL_SECONDS)
        query.stop()
        error = query.exception()
        if error and f"{__name__}.{StopRequested.__name__}" not in str(error):
            raise error
        return self.rows_written

    def run_until(
        self, stop_event: threading.Event, interval: str = IDLE_TRIGGER_INTERVAL
    ) -> int:
        """Run until ``stop_event`` is set or the stream fails. Return the number of rows written."""
        query = self.start(interval)
        while query.isActive and not stop_event.wait(_POLL_SECONDS):
            pass
        return self.stop(query)

    def _start(self, **trigger: Any) -> StreamingQuery:
        self.rows_written, self._last_begun = 0, -1
        self._stopping.clear()
        # The query id and batch ids are both stable for the lifetime of the checkpoint directory.
        query_id: Future[str] = Future()

        def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
            self._last_begun = batch_id
            for batch_no, df in (
                self._cut(micro_batch, batch_id)
                if self.batch_limit
                else [(batch_id, micro_batch)]
            ):
                if self._stopping.is_set():
                    raise StopRequested
                self.rows_written += self.sink(df, Load(query_id.result(), batch_no))
                for table, combine in self.tables.items():
                    merge_small_writes(table, combine)

        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self.progress_dir)
        query_id.set_result(str(query.id))
        return query

    def _cut(
        self, micro_batch: DataFrame, batch_id: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Split a micro-batch into numbered batches. Save the plan first so a replay reuses it despite a new limit."""
        version, plan = self._cuts.latest()
        if plan.get("delivery") != batch_id:
            first_batch_no = (
                plan["first"] + len(range(*plan["starts"])) if plan else batch_id
            )
            plan = {
                "delivery": batch_id,
                "first": first_batch_no,
                "starts": [0, micro_batch.count(), self.batch_limit],
            }
            self._cuts.advance(version + 1, plan)
        batches = iter_ordered_slices(
            micro_batch, ["record_offset", "partition_id"], range(*plan["starts"])
        )
        return enumerate(batches, plan["first"])


def _last_completed_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    if progress is None:
        return -1
    # An idle query reports the id of the next batch, which has not run yet.
    return (
        progress.batchId if "addBatch" in progress.durationMs else progress.batchId - 1
    )
