"""Shared regression helpers: feature hashing for string columns and preparing fitted models for scoring."""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple, TypeVar

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from adtally.session import materialize_with_metrics
from adtally.sources.location import create_scratch_dir

Fitted = TypeVar("Fitted")

# Feature hashing bounds the model size regardless of cardinality, and handles unseen values.
# Colliding values share a coefficient, so allow about ten hash buckets per relevant value.
FEATURE_SLOTS_SETTING = "spark.adtally.featureSlots"
DEFAULT_FEATURE_SLOTS = 2**16
# Each task returns a full gradient on every iteration, which is not worth the overhead for fewer rows than this.
_MIN_ROWS_PER_TASK = 50_000


class TrainingSet(NamedTuple):
    """Training rows with a ``features`` vector, the encoder that produced it, and aggregate metrics of the rows."""

    rows: DataFrame
    encoder: FeatureHasher
    totals: dict[str, Any]


def build_training_set(
    df: DataFrame, feature_cols: Sequence[str], **aggregates: Column
) -> TrainingSet:
    """Materialize ``df`` and hash ``feature_cols`` into a feature vector sized by the session config."""
    df, metrics = materialize_with_metrics(df, cells=count("*"), **aggregates)
    num_features = int(
        df.sparkSession.conf.get(FEATURE_SLOTS_SETTING, str(DEFAULT_FEATURE_SLOTS))
    )
    encoder = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    return TrainingSet(
        encoder.transform(coalesce_small_partitions(df, metrics["cells"])),
        encoder,
        metrics,
    )


def coalesce_small_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce small partitions to reduce the task overhead of each training iteration."""
    return df.coalesce(max(1, math.ceil(row_count / _MIN_ROWS_PER_TASK)))


def save_and_reload(spark: SparkSession, model: Fitted) -> Fitted:
    """Save a fitted model to the shared scratch directory and reload it.

    This drops the training summary, which references the session and so cannot be serialized to executors.
    """
    path = f"{create_scratch_dir(spark)}/model"
    model.save(path)
    return type(model).load(path)
