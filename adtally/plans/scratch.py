"""Factories for empty scratch storage under the cluster's shared directory."""

import uuid

from pyspark.sql import SparkSession

from adtally.sources.catalog import Database
from adtally.sources.jdbc import JdbcTable
from adtally.sources.location import create_scratch_dir
from adtally.sources.topic import FolderTopic
from adtally.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark))


def new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, create_scratch_dir(spark))


def new_database(spark: SparkSession) -> Database:
    return Database(spark, f"adtally_{uuid.uuid4().hex}", create_scratch_dir(spark))


def external_table(spark: SparkSession) -> JdbcTable:
    """Return the JDBC fact table from the session config, falling back to one in a new embedded database."""
    return JdbcTable.from_settings(spark) or JdbcTable.embedded(
        spark, create_scratch_dir(spark)
    )
