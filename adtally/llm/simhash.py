"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, every
from xxhash import xxh64_digest

from adtally.llm.corpus import DocumentSet, unique_column_name
from adtally.llm.hamming_trie import BITS, FINGERPRINTS_PER_TASK, find_spanning_edges
from adtally.llm.texts import map_texts
from adtally.operators.components import connected_components
from adtally.operators.ordering import top_per_group
from adtally.operators.skew import Lookup
from adtally.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Small enough that the per-batch bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(
    text: Column | str = "text", shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in the XXH64 hash of
    more than half of the shingles, including duplicates. A text with fewer than ``shingle_size`` words forms a single
    shingle. A null text or one with no words hashes to 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_size, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
            end = min(start + _SHINGLES_PER_BATCH, num_shingles)
            shingles = map(
                b" ".join,
                zip(
                    *(words[start + shift : end + shift] for shift in range(width)),
                    strict=True,
                ),
            )
            hashes = np.frombuffer(
                b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
            )
            bit_counts += (
                np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def hash_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(map(hash_text, texts.cast(pa.binary()).to_pylist()), pa.int64())

    return map_texts(hash_batch, "long", text)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Cluster (doc_id, fingerprint) rows by Hamming distance, adding each cluster's minimum id as ``component_id``.

    Duplicate fingerprints are aggregated before the shuffle and enter the trie once, so they do not cause skew.
    Only fingerprints that have duplicates or neighbors are joined back to the documents.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    edges = materialize(
        find_spanning_edges(distinct_fingerprints, max_distance, fingerprints_per_task)
    )
    members = (
        Lookup(connected_components(edges), ["node"])
        .join(distinct_fingerprints, "left", node="fingerprint")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = Lookup(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    labels = Lookup(
        component_ids.join(members).select("fingerprint", "component_id"),
        ["fingerprint"],
    )
    return labels.join(fingerprints, "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``, including duplicate rows.

    Only ``doc_id`` and ``text`` are read. Texts with no words share fingerprint 0 and are clustered like any others.
    A row with a null id is assigned to a group but does not determine its ``component_id``, which is null only if
    every id in the group is null.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_size).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id, including null, are treated as one document. All of them are dropped if any is a near
    duplicate of a document with a lower id; otherwise they are deduplicated to a single row.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    keep_flags = groups.groupBy("doc_id").agg(
        every(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
        count("*").alias("rows"),
    )
    duplicates = materialize(keep_flags.filter("NOT stays OR rows > 1"))
    deduped = DocumentSet(duplicates).removed_from(docs)
    if repeated := DocumentSet(duplicates.filter("stays")):
        rank = unique_column_name(docs, "rank")
        deduped = deduped.union(
            top_per_group(
                repeated.rows_in(docs), ["doc_id"], [desc("text")], 1, rank
            ).drop(rank)
        )
    return deduped
