"""Batched construction and search of the proximity graph for one shard of unit vectors (Subramanya et al., 2019).

A graph is a matrix with one row of out-edges per node, padded with ``NO_NODE``. The metric is cosine distance.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
# The first nodes are a random sample and serve as entry points. A single one could lie in a cluster of near-duplicates.
ENTRY_NODES = 16
NODES_PER_BATCH = 256


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Pruning keeps at most ``degree`` edges per node, and a node may accumulate ``slack`` more before it is pruned
    again. Candidate neighbours come from a beam search of width ``beam``. An edge is dropped only if another neighbour
    is ``alpha`` times closer to its target; values above 1 preserve some long-range edges.
    """

    degree: int = 28
    slack: int = 12
    beam: int = 40
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph by inserting vectors in batches that grow with it. The vectors must be in random order."""
    edges = np.full((len(vectors), settings.degree + settings.slack), NO_NODE, np.int32)
    num_nodes = 1
    while num_nodes < len(vectors):
        new_nodes = np.arange(
            num_nodes,
            min(
                num_nodes + 1 + num_nodes // 4,
                num_nodes + NODES_PER_BATCH,
                len(vectors),
            ),
        )
        _, visited = beam_search(
            vectors[:num_nodes], edges[:num_nodes], vectors[new_nodes], settings.beam
        )
        edges[new_nodes] = robust_prune(vectors, new_nodes, visited, settings)
        _add_reverse_edges(vectors, edges, new_nodes, settings)
        num_nodes += len(new_nodes)
    return edges


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found and all visited nodes for each query.

    Each search repeatedly expands the nearest unvisited node in its beam until none remain.
    """
    rows = np.arange(len(queries))
    # Each row of the flattened mask has an extra leading column for NO_NODE.
    seen = np.zeros(len(queries) * (len(vectors) + 1), bool)
    row_offsets = rows[:, None] * (len(vectors) + 1) + 1
    seen[row_offsets + NO_NODE] = True
    # Beam entries are bit-packed as (distance, node, unvisited flag), so a single sort orders the beam.
    empty_entry = np.int64(0x7FFFFFFF_FFFFFFFE)
    beams = np.full((len(queries), beam_width), empty_entry)
    candidates = np.tile(np.arange(min(ENTRY_NODES, len(vectors))), (len(queries), 1))
    visited = []
    while True:
        already_seen = seen[row_offsets + candidates]
        seen[row_offsets + candidates] = True
        entries = (
            _cosine_distances(vectors, queries, candidates)
            .view(np.int32)
            .astype(np.int64)
            << 32
            | candidates << 1
            | 1
        )
        entries[already_seen] = empty_entry
        beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam_width]
        nearest_unvisited = (beams & 1).argmax(axis=1)
        selected = beams[rows, nearest_unvisited]
        if not (selected & 1).any():
            return beams.astype(np.int32) >> 1, np.stack(visited, axis=1)
        beams[rows, nearest_unvisited] = selected & ~1
        visited.append(np.where(selected & 1, selected.astype(np.int32) >> 1, NO_NODE))
        candidates = np.where(selected[:, None] & 1, edges[visited[-1]], NO_NODE)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-edges from its candidates, nearest first, skipping those occluded by a selected neighbour.

    Candidates closer to the node than to any selected neighbour take priority, followed by those that only pass the
    check relaxed by ``alpha``.
    """
    rows = np.arange(len(nodes))
    distances = _cosine_distances(vectors, vectors[nodes], candidates)
    order = distances.argsort(axis=1)
    candidates, distances = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, distances)
    )
    candidate_vectors = vectors[candidates]
    similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    is_eligible = (candidates != NO_NODE) & (candidates != nodes[:, None])
    is_diverse = is_eligible.copy()
    edges = np.full((len(nodes), settings.degree + settings.slack), NO_NODE, np.int32)
    for slot in range(min(settings.degree, candidates.shape[1])):
        selected = np.where(
            is_diverse.any(axis=1),
            is_diverse.argmax(axis=1),
            is_eligible.argmax(axis=1),
        )
        edges[:, slot] = np.where(
            is_eligible[rows, selected], candidates[rows, selected], NO_NODE
        )
        distances_to_selected = 1 - similarities[rows, selected]
        # Square alpha because cosine distance is half the squared Euclidean distance.
        is_eligible &= settings.alpha**2 * distances_to_selected > distances
        is_eligible[rows, selected] = False
        is_diverse &= is_eligible & (distances_to_selected > distances)
    return edges


def _cosine_distances(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.abs(1 - (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0])


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add reverse edges from the neighbours of the new nodes, pruning any adjacency lists that overflow."""
    rows, slots = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[rows], slots], kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows], slots][order]
    while len(targets):
        nodes, first_indices, inverse_indices = np.unique(
            targets, return_index=True, return_inverse=True
        )
        edge_ranks = np.arange(len(targets)) - first_indices[inverse_indices]
        in_current_pass = edge_ranks < settings.degree
        reverse_edges = np.full(
            (len(nodes), edge_ranks[in_current_pass].max() + 1), NO_NODE, np.int32
        )
        reverse_edges[inverse_indices[in_current_pass], edge_ranks[in_current_pass]] = (
            sources[in_current_pass]
        )
        merged = np.sort(np.hstack([edges[nodes], reverse_edges]), axis=1)[:, ::-1]
        edges[nodes] = merged[:, : edges.shape[1]]
        overflow_rows = np.flatnonzero(merged[:, edges.shape[1]] != NO_NODE)
        for start in range(0, len(overflow_rows), NODES_PER_BATCH):
            batch = overflow_rows[start : start + NODES_PER_BATCH]
            edges[nodes[batch]] = robust_prune(
                vectors, nodes[batch], merged[batch], settings
            )
        sources = sources[~in_current_pass]
        targets = targets[~in_current_pass]
