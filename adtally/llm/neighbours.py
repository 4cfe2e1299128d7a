"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of a fixed target size, so clusters and duplicates cannot cause skew.
Each (query block, shard) pair is searched independently, and Spark merges the results.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from adtally.llm.pruned_graph import (
    NO_NODE,
    NODES_PER_BATCH,
    GraphSettings,
    beam_search,
    build_graph,
)
from adtally.llm.texts import to_list_array
from adtally.llm.workers import prepare_workers
from adtally.operators.ordering import top_per_group
from adtally.session import materialize_with_metrics

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 16_384
SEARCH_BEAM_WIDTH = 128

# Selects a shard's candidate nodes for exact reranking: (unit vectors, edges, unit queries) -> nodes.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for vectors that can be normalized; other columns are ignored.

    Drops null ids and vectors that are null, empty, all zero or contain a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    embeddings: DataFrame,
    shard_vectors: int = VECTORS_PER_SHARD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index all valid vectors. The result is a regular DataFrame that can be stored and reused across searches.

    It has one row per node: (dimension, shard, node, vec_ids, embedding, edges). Duplicate vectors within a shard
    share a node, since the graph cannot distinguish them. Vectors of different dimensions are indexed separately.
    """
    prepare_workers()
    vectors, metrics = materialize_with_metrics(
        filter_valid_vectors(embeddings), count=count("*")
    )
    num_shards = max(1, math.ceil(metrics["count"] / shard_vectors))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, first_indices, inverse_indices = np.unique(
            _to_matrix(rows["embedding"]), True, True, axis=0
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        row_to_node = order.argsort()[inverse_indices]
        offsets = np.cumulative_sum(
            np.bincount(row_to_node), dtype=np.int32, include_initial=True
        )
        ids_by_node = pa.ListArray.from_arrays(
            offsets, rows["vec_id"].to_numpy()[row_to_node.argsort(kind="stable")]
        )
        edges = build_graph(
            _l2_normalize(unique_vectors[order]).astype(np.float32), settings
        )
        nodes = rows.drop_columns("vec_id").take(first_indices[order])
        graph_columns = {
            "node": pa.array(range(len(nodes)), pa.int32()),
            "vec_ids": ids_by_node,
            "edges": to_list_array(edges),
        }
        return pa.table(
            {name: nodes[name] for name in nodes.column_names} | graph_columns
        )

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"dimension int, shard int, node int, vec_ids array<long>, embedding {vector_type}, edges array<int>"
    sharded = vectors.withColumns(
        {"dimension": size("embedding"), "shard": _hash_bucket(num_shards)}
    )
    # Shards are small in bytes but expensive to build, so give each one its own partition.
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Beam search all shards for the approximate ``k`` nearest neighbours of each valid query (vec_id, embedding).

    Returns (query_id, rank, vec_id, score), ranked nearest first with ties broken by the smaller id. The query's own
    id is excluded. The score is the cosine similarity of the original vectors in double precision. A wider beam
    improves recall.
    """

    def find_graph_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return beam_search(
            vectors.astype(np.float32),
            edges,
            query_vectors.astype(np.float32),
            max(beam, k + 1),
        )[0]

    return _search_shards(index, queries, k, block_queries, find_graph_candidates)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Find the exact nearest neighbours by brute force, as ground truth for the recall of :func:`search`."""

    def find_exact_candidates(
        vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-query_vectors @ vectors.T, axis=1)[
            :, : k + SEARCH_BEAM_WIDTH
        ]

    return _search_shards(index, queries, k, block_queries, find_exact_candidates)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if the ground truth is empty."""
    joined = ground_truth.select("query_id", "vec_id").join(
        results, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(avg(isnotnull("rank").cast("double")), lit(1.0))
    ).first()[0]


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int,
    find_candidates: CandidateGenerator,
) -> DataFrame:
    prepare_workers()
    index, index_metrics = materialize_with_metrics(
        index, last_shard=coalesce(F.max("shard"), lit(0))
    )
    queries, query_metrics = materialize_with_metrics(
        filter_valid_vectors(queries), count=count("*")
    )
    num_shards = index_metrics["last_shard"] + 1
    num_blocks = max(1, math.ceil(query_metrics["count"] / block_queries))

    def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        if len(query_block) and len(nodes):
            nodes = nodes.sort_by("node")
            vectors = _l2_normalize(_to_matrix(nodes["embedding"]))
            edges = _to_matrix(nodes["edges"])
            # Ties between duplicates go to the smallest ids. Keep k + 1 in case one is the query's own id.
            ids_by_node = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
            for start in range(0, len(query_block), NODES_PER_BATCH):
                batch = query_block.slice(start, NODES_PER_BATCH)
                query_vectors = _l2_normalize(_to_matrix(batch["embedding"]))
                results.append(
                    _rerank_top_k(
                        batch["vec_id"].to_numpy(),
                        query_vectors,
                        find_candidates(vectors, edges, query_vectors),
                        vectors,
                        ids_by_node,
                        k,
                    )
                )
        return pa.concat_tables(results)

    def with_cogroup_key(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        """Add shard and block columns, and a cogroup key that identifies the (block, shard) pair."""
        bucketed = df.withColumn("shard", shard).withColumn("block", block)
        return bucketed.withColumn(
            "meeting", col("block").cast("long") * num_shards + col("shard")
        )

    keyed_queries = with_cogroup_key(
        queries.withColumn("dimension", size("embedding")),
        _explode_buckets(num_shards),
        _hash_bucket(num_blocks),
    )
    keyed_index = with_cogroup_key(index, col("shard"), _explode_buckets(num_blocks))
    cogrouped = keyed_queries.groupBy("dimension", "meeting").cogroup(
        keyed_index.groupBy("dimension", "meeting")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _rerank_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> pa.Table:
    """Score candidate nodes by exact cosine similarity and keep the top ``k`` vector ids per query."""
    scores = np.stack(
        [(queries * vectors[column]).sum(axis=1) for column in candidates.T], axis=1
    )
    rows, slots = np.nonzero(candidates != NO_NODE)
    id_lists = ids_by_node.take(candidates[rows, slots])
    vec_ids = id_lists.flatten().to_numpy()
    candidate_indices = id_lists.value_parent_indices().to_numpy()
    rows, scores = rows[candidate_indices], scores[rows, slots][candidate_indices]
    order = np.lexsort((vec_ids, -scores, rows))
    order = order[vec_ids[order] != query_ids[rows[order]]]
    top_k = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vec_ids[top_k],
            "score": scores[top_k],
        }
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length in double precision, prescaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
