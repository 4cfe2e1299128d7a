"""Readers for input files with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adtally import schemas
from adtally.session import configure
from adtally.sources.topic import RecordFiles
from adtally.sources.warehouse import fact_table, rollup_table


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, partitioned or not, with columns in schema order."""
    return spark.read.schema(schema).parquet(path).to(schema)


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one request body per file, using the path as ``request_id`` and the modification time as ``received_at``."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("request_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("request_body"),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism so expensive parsing uses all cores. No-op with enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


class Dataset:
    """A directory with one ``<table>.parquet`` per pipeline stage.

    A warehouse directory also works when only the facts and the rollup are needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path

    def ingest_requests(self) -> DataFrame:
        return self._read("ingest_requests", schemas.INGEST_REQUESTS)

    def topic_records(self, topic: str | None = None) -> DataFrame:
        """Read topic records, optionally filtered to one topic."""
        records = self._read("topic_records", schemas.TOPIC_RECORDS)
        return records.filter(col("topic") == topic) if topic else records

    def topic(self, name: str) -> RecordFiles:
        """Return a file-backed source that reads one topic's records in place."""
        return RecordFiles(self.spark, f"{self.path}/topic_records.parquet", name)

    def consumer_commits(self) -> DataFrame:
        return self._read("consumer_commits", schemas.CONSUMER_COMMITS)

    def typed_events(self) -> DataFrame:
        return self._read("decoded_events", schemas.TYPED_EVENTS)

    def facts(self) -> DataFrame:
        warehouse_table = fact_table(self.spark, self.path)
        return (
            warehouse_table.read()
            if warehouse_table.exists()
            else self._read("ad_events", schemas.FACTS)
        )

    def daily_deltas(self) -> DataFrame:
        return self._read("daily_deltas", schemas.DAILY_DELTAS)

    def rollup(self) -> DataFrame:
        """Read the rollup rows, which may not be compacted, with spend as an exact decimal."""
        warehouse_table = rollup_table(self.spark, self.path)
        if warehouse_table.exists():
            return warehouse_table.read()
        return self.daily_deltas().withColumn(
            "spend_usd", col("spend_usd").cast(schemas.MONEY)
        )

    def report_requests(self) -> DataFrame:
        return self._read("report_requests", schemas.REPORT_REQUESTS)

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests", schemas.ERASURE_REQUESTS)

    def campaign_budgets(self) -> DataFrame:
        return self._read("campaign_budgets", schemas.CAMPAIGN_BUDGETS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.path}/{table}.parquet", schema)
