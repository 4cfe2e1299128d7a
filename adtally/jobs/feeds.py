"""Export each advertiser's events as CSV files with pseudonymized user ids.

A delivery is a versioned directory that is published atomically with its manifests and supersedes the previous one::

    000000000002/advertiser=acme-5c2e.../content=events/part-*.csv
    000000000002/advertiser=acme-5c2e.../content=manifest/part-*.json
"""

import hashlib
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructField, StructType

from adtally.schemas import FACTS
from adtally.session import materialize_with_metrics
from adtally.sources.commits import CommitLog
from adtally.sources.location import Location

log = logging.getLogger(__name__)

FEED_SCHEMA = StructType(
    [
        StructField(field.name.replace("user_id", "user_token"), field.dataType)
        for field in FACTS
    ]
)
ROWS_PER_FILE = 1_000_000

# RFC 4180 with every value quoted, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The block size of SHA-256, and the inner and outer pads of HMAC.
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


class DeliveryResult(NamedTuple):
    """The delivery path, the number of rows delivered, and the number withheld for having no advertiser."""

    path: str
    delivered: int
    withheld: int


def user_token(secret: str) -> Column:
    """Return the HMAC-SHA256 of the advertiser and user ids, so that users cannot be linked across advertisers."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (lit(bytes(byte ^ pad for byte in key)) for pad in _PADS)
    message = concat_ws(
        ":", octet_length("advertiser_id"), "advertiser_id", "user_id"
    ).cast("binary")
    token = sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)
    return when(col("user_id") == "", "").otherwise(token)


def deliver_feed(facts: DataFrame, feed_path: str, secret: str) -> DeliveryResult:
    """Write a new delivery of all facts that have an advertiser id. Large advertisers are split across tasks.

    Each manifest lists an advertiser's files with row counts obtained by reading them back.
    """
    spark = facts.sparkSession
    commit_log = CommitLog(Location(spark, feed_path))
    version = commit_log.latest()[0] + 1
    staged = commit_log.stage()
    has_advertiser = col("advertiser_id") != ""
    delivered, withheld = facts.agg(
        count_if(has_advertiser), count_if(~has_advertiser)
    ).first()

    def write_by_advertiser(df: DataFrame, content: str, **options: object) -> None:
        # An id can be any string, so the directory name combines the sanitized id with a hash of the original.
        sanitized_id = substring(
            regexp_replace("advertiser_id", "[^A-Za-z0-9]", "_"), 1, 40
        )
        dir_name = concat_ws(
            "-", sanitized_id, substring(sha2("advertiser_id", 256), 1, 32)
        )
        output_df = df.withColumns(
            {"advertiser": dir_name, "content": lit(content)}
        ).hint("rebalance", "advertiser")
        output_df.write.save(
            staged.path, mode="append", partitionBy=["advertiser", "content"], **options
        )

    if delivered:
        feed = (
            facts.filter(has_advertiser)
            .withColumn("user_token", user_token(secret))
            .select(*FEED_SCHEMA.names)
        )
        write_by_advertiser(
            feed, "events", format="csv", maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
        )
        by_file = _read(spark, staged.path).groupBy(
            "advertiser_id", col("_metadata.file_name").alias("file")
        )
        manifests, metrics = materialize_with_metrics(
            by_file.agg(count("*").alias("rows")), total=F.sum("rows")
        )
        if metrics["total"] != delivered:
            raise RuntimeError(
                f"the files hold {metrics['total']} rows instead of {delivered}"
            )
        write_by_advertiser(manifests, "manifest", format="json")
    commit_log.advance(version, {"delivered": delivered, "withheld": withheld}, staged)
    log.info("delivered %d rows and withheld %d", delivered, withheld)
    return DeliveryResult(commit_log.folder_of(version).path, delivered, withheld)


def read_delivery(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read all event rows from the latest delivery."""
    commit_log = CommitLog(Location(spark, feed_path))
    version, counts = commit_log.latest()
    if not counts.get("delivered"):
        return spark.range(0).select().to(FEED_SCHEMA)
    # Facts contain no nulls, but Spark reads empty strings as null.
    return _read(spark, commit_log.folder_of(version).path).fillna("")


def _read(spark: SparkSession, delivery_path: str) -> DataFrame:
    reader = spark.read.schema(FEED_SCHEMA).options(
        recursiveFileLookup=True, **CSV_OPTIONS
    )
    return reader.csv(f"{delivery_path}/*/content=events")
