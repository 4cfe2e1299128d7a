"""Self-join 64-bit fingerprints on Hamming distance using a binary trie.

The join traverses pairs of trie nodes. Each pair tracks the Hamming distance between its two prefixes and is pruned
when that exceeds the error budget. The upper levels are expanded with DataFrame operations until every node pair is
small enough for one task; the remaining levels are traversed locally within tasks.

The budget increases with depth, which keeps the search space small. Split the bits into ``distance + 1`` blocks
arranged in a ring. If two fingerprints differ in at most ``distance`` bits, there is a rotation in which the first
block has no errors, the first two have at most one, and so on (the pigeonring principle; Qin and Xiao, 2018). One trie
per rotation, allowing one more error per block, therefore finds every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from adtally.llm.workers import prepare_workers
from adtally.operators.skew import Lookup
from adtally.session import materialize

BITS = 64
FINGERPRINTS_PER_TASK = 50_000

# A node pair is identified by its trie rotation, its depth, the XOR of its prefixes, and the smaller prefix.
_NODE_PAIR_KEYS = ["rotation", "depth", "differing", "prefix"]
_LEVELS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class DistanceBudget:
    distance: int

    @property
    def block(self) -> int:
        return BITS // (self.distance + 1)

    def at(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between the first ``depth`` bits of two keys."""
        return min(self.distance, (depth - 1) // self.block)


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (a, b) that span the connected components of the given distinct fingerprints.

    Two fingerprints are adjacent if they differ in at most ``distance`` bits. Each task reduces its matches to a
    spanning forest, so the edge count of a dense cluster is linear in its size. ``fingerprints_per_task`` only
    controls where traversal switches from distributed to task-local; it does not affect the components.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    prepare_workers()
    budget = DistanceBudget(distance)
    rotations = array(
        *(
            _rotate_left(col("fingerprint"), rotation * budget.block)
            for rotation in range(distance + 1)
        )
    )
    rows = fingerprints.select(
        "fingerprint",
        posexplode(rotations).alias("rotation", "key"),
        lit(0).cast("long").alias("differing"),
    )
    pair_members = reduce(
        DataFrame.unionByName,
        _split_node_pairs(rows, budget, max(2, fingerprints_per_task)),
    )
    sorted_members = pair_members.repartition(*_NODE_PAIR_KEYS).sortWithinPartitions(
        *_NODE_PAIR_KEYS, "key"
    )
    return sorted_members.mapInArrow(
        lambda batches: map(
            partial(_build_spanning_forest, budget), _rebatch_by_pair(batches)
        ),
        "a long, b long",
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, BITS - shift))
        if shift
        else bits
    )


def _split_node_pairs(
    rows: DataFrame, budget: DistanceBudget, max_keys: int
) -> Iterator[DataFrame]:
    """Split node pairs until none exceeds ``max_keys`` keys. Yield a DataFrame per depth with a row per (pair, key)."""
    depth = budget.block
    while True:
        prefix = col("key").bitwiseAND(lit(-1 << (BITS - depth)))
        paired_prefix = prefix.bitwiseXOR(col("differing"))
        rows = rows.withColumns(
            {
                "depth": lit(depth),
                "prefix": least(prefix, paired_prefix),
                "second": prefix > paired_prefix,
            }
        )
        pair_sizes = rows.groupBy(*_NODE_PAIR_KEYS).agg(
            count("*").alias("size"),
            ((col("differing") == 0) | (F.min("second") != F.max("second"))).alias(
                "has_both_nodes"
            ),
        )
        oversized_pairs = Lookup(
            pair_sizes.filter(col("size") > max_keys), _NODE_PAIR_KEYS, pairs=count("*")
        )
        if not oversized_pairs.measures["pairs"]:
            yield rows
            return
        yield oversized_pairs.join(rows, "left_anti")

        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        depth += levels
        child_masks = array(
            *(
                col("differing").bitwiseOR(lit(bits << (BITS - depth)))
                for bits in range(2**levels)
            )
        )
        child_rows = (
            oversized_pairs.join(rows)
            .filter("has_both_nodes")
            .withColumn("differing", explode(child_masks))
        )
        within_budget = child_rows.filter(bit_count("differing") <= budget.at(depth))
        rows = materialize(
            within_budget.select("fingerprint", "rotation", "key", "differing")
        )


def _find_pair_starts(rows: pa.RecordBatch) -> np.ndarray:
    key_changed = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in _NODE_PAIR_KEYS], axis=0
    )
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_pair_start = _find_pair_starts(rows)[-1]
        buffered = [rows[last_pair_start:]]
        if last_pair_start:
            yield rows[:last_pair_start]
    yield from buffered


def _build_spanning_forest(
    budget: DistanceBudget, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Traverse the subtrees of these node pairs and link each fingerprint to the first one in its component."""
    starts = _find_pair_starts(rows)
    ends = np.append(starts[1:], len(rows))
    splits = ends - np.add.reduceat(rows["second"].cast(pa.int64()).to_numpy(), starts)
    errors = np.bitwise_count(rows["differing"].to_numpy()[starts])
    pairs = np.stack(
        [starts, splits, np.where(errors > 0, splits, starts), ends, errors]
    )
    keys = rows["key"].to_numpy().view(np.uint64)
    depths = rows["depth"].to_numpy()[starts]

    roots = np.arange(len(rows))
    for depth in np.unique(depths).tolist():
        for left, right in _traverse_trie(
            keys, pairs[:, depths == depth], depth, budget
        ):
            roots = _union_roots(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        {
            "a": rows["fingerprint"].take(non_roots),
            "b": rows["fingerprint"].take(roots[non_roots]),
        }
    )


def _traverse_trie(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: DistanceBudget
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) indices of matching keys under the given node pairs.

    The sorted keys form an implicit trie in which each node is an index range. Each column of ``pairs`` holds two
    ranges and the Hamming distance between their prefixes. Pairs are expanded one level at a time in vectorized
    batches, depth first to keep the stack small.
    """

    @cache
    def cumulative_bit_counts(level: int) -> np.ndarray:
        return np.cumulative_sum(
            keys >> (BITS - 1 - level) & 1, dtype=np.int32, include_initial=True
        )

    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        left, left_end, right, right_end, errors = pairs
        is_viable = (
            (errors <= budget.at(depth)) & (left < left_end) & (right < right_end)
        )
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_candidate = is_viable & is_leaf_pair & (left != right)
        is_match = (
            np.bitwise_count(keys[left[is_candidate]] ^ keys[right[is_candidate]])
            <= budget.distance
        )
        yield left[is_candidate][is_match], right[is_candidate][is_match]

        left, left_end, right, right_end, errors = pairs[:, is_viable & ~is_leaf_pair]
        if len(left):
            bit_counts = cumulative_bit_counts(depth)
            left_mid = left_end - bit_counts[left_end] + bit_counts[left]
            right_mid = right_end - bit_counts[right_end] + bit_counts[right]
            children = np.hstack(
                [
                    np.stack([left, left_mid, right, right_mid, errors]),
                    np.stack([left_mid, left_end, right_mid, right_end, errors]),
                    np.stack([left, left_mid, right_mid, right_end, errors + 1]),
                    np.stack([left_mid, left_end, right, right_mid, errors + 1])[
                        :, left != right
                    ],
                ]
            )
            batch_starts = range(0, children.shape[1], _PAIRS_PER_BATCH)
            stack += [
                (depth + 1, children[:, start : start + _PAIRS_PER_BATCH])
                for start in batch_starts
            ]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) pair and compress paths so every index points to the smallest one in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
