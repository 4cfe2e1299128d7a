"""Helpers for reading corpus tables and for splitting, sampling and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    crc32,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from adtally.llm.texts import sanitize_text
from adtally.operators.ordering import top_per_group
from adtally.operators.skew import Lookup
from adtally.session import configure, materialize

# Sample and model size grow with label cardinality, so a column with more distinct values than this is rejected.
MAX_LABELS = 500


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 25% holdout set excluded from all training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_by_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return a stratified sample of at most ``per_label`` documents per label, as (doc_id, text, label, weight).

    ``labels`` has doc_id and label columns. Documents are sampled by a hash of their id, so the result does not depend
    on partitioning or row order; ``weight`` is the number of labelled rows that each sampled row represents. Rows with
    a null id or label are dropped, an id sampled under several labels keeps the greatest, and texts are deduplicated
    within each label. The sample is materialized in the shared directory.
    """
    labelled = labels.select("doc_id", "label").dropna()
    label_counts = Lookup(
        labelled.groupBy("label").agg(count("*").alias("size")),
        ["label"],
        labels=count("*"),
    )
    if label_counts.measures["labels"] > MAX_LABELS:
        raise ValueError(
            f"there are {label_counts.measures['labels']} different labels, and a model takes {MAX_LABELS}"
        )
    # Downsample to about twice the sample size first, so the collected id set stays small even for frequent labels.
    sample_key = pmod(xxhash64("doc_id"), 2**52) / 2**52
    candidates = label_counts.join(labelled).filter(
        sample_key * col("size") < 2 * per_label + 50
    )
    bottom_k = F.slice(
        sort_array(collect_set(struct(sample_key, "doc_id"))), 1, per_label
    )
    sampled_ids = candidates.groupBy("label", "size").agg(
        explode(bottom_k["doc_id"]).alias("doc_id")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .withColumn("text", sanitize_text())
    )
    deduped = top_per_group(texts, ["doc_id"], [desc("label"), xxhash64("text")], 1)
    weight = greatest(F.max("size") / per_label, lit(1.0))
    return materialize(
        deduped.groupBy("text", "label").agg(
            F.min("doc_id").alias("doc_id"), weight.alias("weight")
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class DocumentSet:
    """A set of document ids for null-safe filtering. Rows that share an id are included or excluded together."""

    def __init__(self, ids: DataFrame):
        self._ids = Lookup(
            ids.select(struct("doc_id").alias("key")).distinct(),
            ["key"],
            size=count("*"),
        )

    def __bool__(self) -> bool:
        return self._ids.measures["size"] > 0

    def rows_in(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_semi")

    def removed_from(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        keyed_docs = docs.select(
            struct("doc_id").alias("key"), struct("*").alias("row")
        )
        return self._ids.join(keyed_docs, how).select("row.*")
