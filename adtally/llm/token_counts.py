"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once. Totals, quantiles and the effect of any context limit are then derived from the
histogram's suffix sums, without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    when,
)

from adtally.llm.texts import map_texts
from adtally.llm.tokens import broadcast_encoder
from adtally.operators.skew import Lookup
from adtally.session import materialize_with_metrics

# Suffix sums are computed within length buckets of this width, and then across the bucket totals.
LENGTH_BUCKET_WIDTH = 256


def count_tokens(
    text: Column | str = "text", tokenizer_path: str | None = None
) -> Column:
    """Count the tokens in the full text, without adding special tokens. Null or empty text counts as 0."""
    encoder = broadcast_encoder(tokenizer_path)
    return map_texts(
        lambda texts: pa.array(np.diff(encoder.value.encode(texts)[1]), pa.int64()),
        "long",
        text,
    )


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct ``length`` in tokens. Every row of ``docs`` is counted, and only ``text`` is read.

    ``documents`` counts the documents of exactly that length. ``documents_from`` and ``tokens_from`` total those of at
    least that length, ``quantile`` is the fraction of at most that length, and ``truncated_tokens`` is the token count
    after truncating every document to it. ``total_documents`` and ``total_tokens`` are the same in all rows.
    Empty input produces no rows.
    """
    counts = (
        docs.select(count_tokens("text", tokenizer_path).alias("length"))
        .groupBy("length")
        .count()
    )
    tokens = F.col("length") * F.col("count")
    counts, totals = materialize_with_metrics(
        counts.withColumn("band", floor(F.col("length") / LENGTH_BUCKET_WIDTH)),
        total_documents=F.sum("count"),
        total_tokens=F.sum(tokens),
    )
    longer = Window.orderBy(desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("band").agg(
        F.sum("count").alias("later_documents"), F.sum(tokens).alias("later_tokens")
    )
    buckets = buckets.withColumns(
        {col: coalesce(F.sum(col).over(longer), lit(0)) for col in buckets.columns[1:]}
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("length"))
    suffix_sums = (
        Lookup(buckets, ["band"])
        .join(counts)
        .select(
            "length",
            F.col("count").alias("documents"),
            (F.sum("count").over(bucket_window) + F.col("later_documents")).alias(
                "documents_from"
            ),
            (F.sum(tokens).over(bucket_window) + F.col("later_tokens")).alias(
                "tokens_from"
            ),
            *(lit(total).cast("long").alias(name) for name, total in totals.items()),
        )
    )
    return suffix_sums.withColumns(
        {
            "quantile": expr(
                "(total_documents - documents_from + documents) / total_documents"
            ),
            "truncated_tokens": expr(
                "total_tokens - tokens_from + length * documents_from"
            ),
        }
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``) in [0, 1], return the smallest ``length`` whose quantile is at least that."""
    exploded = histogram.withColumn(
        "share", explode(array(*(lit(Decimal(str(p))) for p in probabilities)))
    )
    rank = greatest(ceil(F.col("share") * F.col("total_documents")), lit(1))
    num_shorter = F.col("total_documents") - F.col("documents_from")
    quantiles = exploded.filter(
        (num_shorter < rank) & (rank <= num_shorter + F.col("documents"))
    )
    return quantiles.select(F.col("share").cast("double"), "length")


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )

    def sum_over_limit(suffix_sum_col: str) -> Column:
        """Return the suffix sum at the smallest length that exceeds the limit."""
        return F.max(
            when(
                F.col("length") > F.col("context_limit"), F.col(suffix_sum_col)
            ).otherwise(0)
        )

    tokens_lost = sum_over_limit("tokens_from") - F.col(
        "context_limit"
    ) * sum_over_limit("documents_from")
    return exploded.groupBy("context_limit").agg(
        sum_over_limit("documents_from").alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
