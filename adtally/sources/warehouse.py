"""The tables populated by ingestion, stored under one warehouse directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from adtally import schemas
from adtally.schemas import DATE, INT, LONG, TEXT, struct
from adtally.sources.location import Location
from adtally.sources.table import Table

QUARANTINE = struct(schemas.TOPIC_RECORDS, reason=TEXT, arrival_date=DATE)
REPAIRED_RECORDS = struct(QUARANTINE, redrive_no=LONG)
REJECTED_EVENTS = struct(schemas.TYPED_EVENTS, reason=TEXT, arrival_date=DATE)
REJECTED_REQUESTS = struct(
    schemas.INGEST_REQUESTS, pos=INT, reason=TEXT, arrival_date=DATE
)
RECEIPTS = struct(schemas.RECEIPTS, arrival_date=DATE)
CONSUMER_COMMITS = struct(
    schemas.CONSUMER_COMMITS, records_read=LONG, rows_written=LONG, commit_date=DATE
)
LOAD_METRICS = struct(
    load_name=TEXT,
    batch_no=LONG,
    landed_at=schemas.TIMESTAMP,
    records_read=LONG,
    written=LONG,
    **dict.fromkeys(schemas.REJECT_REASONS, LONG),
    table_total=LONG,
    load_date=DATE,
)


def fact_table(
    spark: SparkSession, warehouse_dir: str, schema: StructType = schemas.FACTS
) -> Table:
    """Return the event fact table, partitioned and sorted for reading one campaign over a date range."""
    return Table(
        spark,
        f"{warehouse_dir}/ad_events",
        schema,
        sort_by=["campaign_id", "event_type"],
    )


def rollup_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the table of totals per day and campaign. Until compaction, a key can have several additive rows."""
    return Table(
        spark,
        f"{warehouse_dir}/campaign_daily",
        schemas.ROLLUP,
        sort_by=["campaign_id"],
    )


class Warehouse:
    """The fact table, its daily rollup, and the audit tables for rejects and loads."""

    def __init__(
        self, spark: SparkSession, path: str, fact_schema: StructType = schemas.FACTS
    ):
        self.spark = spark
        self.path = path
        self.facts = fact_table(spark, path, fact_schema)
        self.rollup = rollup_table(spark, path)
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE, "arrival_date")
        self.repaired_records = Table(
            spark, f"{path}/repaired_records", REPAIRED_RECORDS, "redrive_no"
        )
        self.rejected_events = Table(
            spark, f"{path}/rejected_events", REJECTED_EVENTS, "arrival_date"
        )
        self.rejected_requests = Table(
            spark, f"{path}/rejected_requests", REJECTED_REQUESTS, "arrival_date"
        )
        self.receipts = Table(spark, f"{path}/receipts", RECEIPTS, "arrival_date")
        self.consumer_commits = Table(
            spark, f"{path}/consumer_commits", CONSUMER_COMMITS, "commit_date"
        )
        self.load_metrics = Table(
            spark, f"{path}/load_metrics", LOAD_METRICS, "load_date"
        )

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def progress_dir(self, stream_name: str) -> str:
        """Return the default checkpoint directory for a stream that writes to this warehouse."""
        return f"{self.path}/progress/{stream_name}"


class ExistingWarehouse(Warehouse):
    """A warehouse that must already exist, so a mistyped path fails instead of reading as an empty warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"there is no warehouse at {path}")
        super().__init__(spark, path)
