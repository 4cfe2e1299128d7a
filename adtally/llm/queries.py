"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from adtally.llm import (
    credentials,
    decontamination,
    neighbours,
    packing,
    simhash,
    token_counts,
)
from adtally.llm.corpus import held_out, read_table
from adtally.llm.language import LanguageModel
from adtally.llm.quality import QualityModel
from adtally.llm.toxicity import ToxicityModel

TOXIC_FROM, GOOD_FROM = 0.3, 0.7
QUERY_EVERY, NEIGHBOURS = 50, 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        ToxicityModel.fit(
            docs, _read_training_labels(spark, data_dir, "toxic")
        ).score(),
        TOXIC_FROM,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        QualityModel.fit(
            docs, _read_training_labels(spark, data_dir, "quality")
        ).score(),
        GOOD_FROM,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the declared languages of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    language = LanguageModel.fit(docs.filter(~held_out())).identify()
    predictions = docs.select(
        "doc_id", held_out().alias("held_out"), language.alias("language")
    )
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and the amount of overlap."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence findings, plus all findings as kind:start:end.

    A high-confidence finding is reported as its full match, so the span of an assignment starts at its key.
    """

    def to_sortable_entry(span: Column, index: Column) -> Column:
        start = when(span["sure"], span["start"] - span["lead"]).otherwise(
            span["start"]
        )
        label = concat_ws(":", span["kind"], start, span["end"])
        return struct(
            start.alias("start"),
            (~span["sure"]).alias("weak"),
            index.alias("place"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["label"], ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.with_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in credentials.RULES if rule.sure_from),
        sha2(format_spans(F.filter("secrets", lambda span: span["sure"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts by token length, with the totals, quantile and truncated total at each length."""
    return token_counts.compute_length_histogram(
        read_table(spark, data_dir, "documents")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, returning a checksum in place of each chunk's token ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing.assign_chunks_to_sequences(
        packing.chunk_documents(docs).drop("ids"), packing.compute_group_count(docs)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every 50th embedding, excluding the embedding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, NEIGHBOURS)


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(name).alias("label"))
    )


def _score_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
