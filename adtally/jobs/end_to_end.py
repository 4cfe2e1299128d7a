"""End-to-end pipeline: requests to topic, topic to facts and rollup, rollup to report."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.jobs.gateway import ingest
from adtally.operators.rollup import total_rollup, with_kpis
from adtally.sources.commits import Load
from adtally.sources.topic import Topic
from adtally.sources.warehouse import Warehouse
from adtally.streaming.workers import BULK_BATCH_LIMIT, group_worker

log = logging.getLogger(__name__)


class PipelineResult(NamedTuple):
    """The campaign report and the warehouse's event counts at each stage, cumulative over all runs.

    ``produced`` equals ``landed`` plus ``dropped`` as long as the topic has no other producer.
    """

    report: DataFrame
    produced: int
    landed: int
    dropped: int


def run(
    requests: DataFrame, topic: Topic, warehouse: Warehouse, load: Load
) -> PipelineResult:
    """Run the pipeline from requests to report. Missing tables are created, and reruns are idempotent."""
    ingest(requests, topic, warehouse, load)
    group_worker(topic, warehouse, max_records=BULK_BATCH_LIMIT).drain()
    (produced,) = warehouse.receipts.read().agg(F.sum("produced")).na.fill(0).first()
    consumed, landed = (
        warehouse.load_metrics.read()
        .agg(F.sum("records_read"), F.sum("written"))
        .na.fill(0)
        .first()
    )
    log.info(
        "so far %d events produced, %d landed and %d dropped",
        produced,
        landed,
        consumed - landed,
    )
    report = with_kpis(total_rollup(warehouse.rollup.read(), "campaign_id")).orderBy(
        "campaign_id"
    )
    return PipelineResult(report, produced, landed, consumed - landed)
