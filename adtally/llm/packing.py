"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from adtally.llm.corpus import unique_column_name
from adtally.llm.texts import map_texts
from adtally.llm.tokens import broadcast_encoder
from adtally.llm.workers import prepare_workers
from adtally.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
END_ID = 1
ID_BYTES = 4


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, ids) per chunk; ``ids`` are little-endian 32-bit integers.
    A document that fits in one sequence is never split. A null or empty text produces only ``end_id``. All rows are
    encoded, including those with null or duplicate document ids. Other columns are ignored.
    """
    encoder = broadcast_encoder(tokenizer_path)

    def tokenize_and_chunk(texts: pa.StringArray) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        ids, offsets = np.insert(ids, offsets[1:], end_id).astype(
            "<u4"
        ), offsets + np.arange(len(offsets))
        chunks = [
            [
                ids[start : min(start + capacity, doc_end)].tobytes()
                for start in range(doc_start, doc_end, capacity)
            ]
            for doc_start, doc_end in pairwise(offsets.tolist())
        ]
        columns = [
            pa.array(np.diff(offsets), pa.int64()),
            pa.array(chunks, pa.list_(pa.binary())),
        ]
        return pa.StructArray.from_arrays(columns, ["doc_tokens", "pieces"])

    encoded = docs.select(
        "doc_id",
        map_texts(
            tokenize_and_chunk, "struct<doc_tokens: long, pieces: array<binary>>"
        ).alias("cut"),
    )
    return encoded.select(
        "doc_id",
        "cut.doc_tokens",
        posexplode_outer("cut.pieces").alias("number", "ids"),
    ).select(
        "doc_id",
        (col("number").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


class FirstFitPacker:
    """First-fit bin packer for one group, backed by a tournament tree of remaining sequence capacity.

    Each internal node stores the maximum remaining capacity in its subtree, so finding the first fit takes logarithmic
    time. Chunks must arrive in descending length order; those that fill a whole sequence bypass the tree.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.full = 0
        self.room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the first sequence with enough capacity and return (sequence index, offset)."""
        if length > self.capacity:
            raise ValueError(
                f"a piece of {length} ids does not fit a sequence of {self.capacity}"
            )
        if length == self.capacity:
            self.full += 1
            return self.full - 1, 0
        if self.room[1] < length:
            self._double()
        tree = self.room
        num_leaves = len(self.room) // 2
        node = 1
        while node < num_leaves:
            node = 2 * node + (tree[2 * node] < length)
        sequence_index = self.full + node - num_leaves
        offset = self.capacity - tree[node]
        tree[node] -= length
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return sequence_index, offset

    def _double(self) -> None:
        num_leaves = len(self.room) // 2
        tree = self.room = (
            [0] * (2 * num_leaves)
            + self.room[num_leaves:]
            + [self.capacity] * num_leaves
        )
        for node in reversed(range(1, 2 * num_leaves)):
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def compute_group_count(docs: DataFrame, docs_per_group: int = 4096) -> int:
    """Return the number of packing groups. A document has at most one partial chunk, so this bounds the tree size."""
    return max(1, math.ceil(docs.count() / docs_per_group))


def assign_chunks_to_sequences(
    chunks: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (doc_id, start, length), preserving their other columns.

    Chunks are bucketed into groups by a seeded hash, regardless of source, and each group is packed independently.
    The hash includes ``ids_crc32`` if present, so different texts with a shared or null id are distributed as evenly
    as duplicates of one text. Only rows with both the same id and the same text are guaranteed to share a group.

    Spark sorts the chunks by descending length, then by id; each task streams them and keeps only its tree in memory.
    The result is deterministic for the given rows and seed. Sequence ids are unique but not consecutive.
    """
    prepare_workers()
    chunks = chunks.drop("sequence_id", "offset")
    group_col = unique_column_name(chunks, "group")
    key_cols = ["doc_id", "start", *({"ids_crc32"} & set(chunks.columns))]
    bucketed = chunks.withColumn(
        group_col, pmod(xxhash64(lit(seed), *key_cols), groups)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            group_ids = batch[group_col].to_pylist()
            lengths = batch["length"].to_pylist()
            for row, (group_id, length) in enumerate(
                zip(group_ids, lengths, strict=True)
            ):
                if group_id != current_group:
                    current_group = group_id
                    packer = FirstFitPacker(capacity)
                sequence_index, offset = packer.place(length)
                assignments[:, row] = sequence_index * groups + group_id, offset
            yield batch.append_column(
                "sequence_id", pa.array(assignments[0])
            ).append_column("offset", pa.array(assignments[1]))

    output_schema = (
        StructType([*bucketed.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # Groups are evenly sized, so assign them round-robin. Hashing would give some partitions several times as many.
    num_partitions = min(groups, get_shuffle_partitions(chunks.sparkSession))
    partitioned = bucketed.repartitionById(
        num_partitions, (col(group_col) % num_partitions).cast("int")
    )
    sorted_chunks = partitioned.sortWithinPartitions(
        group_col, desc("length"), *key_cols
    )
    return sorted_chunks.mapInArrow(pack_partition, output_schema).drop(group_col)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents`, including token ids, each with its sequence id and offset."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity),
        compute_group_count(docs),
        capacity,
        seed,
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: (sequence_id, tokens, offsets, ids), where ``offsets`` marks each chunk's start.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two, since those sequences can be batched
    with others of the same length without padding.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
