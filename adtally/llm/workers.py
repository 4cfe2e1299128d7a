"""Distribute this package and small models to the Python workers on the executors."""

import io
import zipfile
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from adtally.sources.location import Location, create_scratch_dir

# Limit the Arrow batch size: a worker holds several copies of each batch, outside Spark-managed memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def prepare_workers() -> SparkSession:
    """Configure the active session to run this package's Python UDFs, and return it."""
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_sources(spark.sparkContext)
    return spark


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast a model of bounded size, so it is sent once per worker instead of with every task."""
    return prepare_workers().sparkContext.broadcast(model)


@cache
def _ship_sources(context: SparkContext) -> None:
    """Ship the package as a zip so executors need not install it. A package run from an archive is already shipped."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    scratch_dir = Location(spark, create_scratch_dir(spark))
    target = scratch_dir / f"{scratch_dir.name}.zip"
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.path)
