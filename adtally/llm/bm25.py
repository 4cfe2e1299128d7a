"""A BM25 inverted index that finds all entries above a threshold using block-max WAND (Ding and Suel, 2011).

An entry's BM25 score for a query is normalised by its score against its own terms, so one threshold works for entries
of any length. Blocks are ranges of entry ids shared by all posting lists. This allows block maxima to be summed for
many queries at once, so cursors only visit the live blocks that survive pruning (Dimopoulos et al., 2013).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np

from adtally.llm.texts import concat_ranges

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

# Block pruning assumes that every query matches an entry's most frequent terms, up to this fraction of the threshold.
# This avoids reading their long posting lists when summing block bounds.
_GRANTED_SHARE = 0.35
_SUMS_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-9


class InvertedIndex:
    """An index over entries, each an array of term ids. The posting list for term ``t`` starts at ``starts[t]``."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        idf: np.ndarray,
        mean_length: float,
        threshold: float,
    ):
        self.threshold = threshold - _ROUNDING_TOLERANCE
        lengths = np.array([len(entry) for entry in entries])
        occurrences = np.concatenate(entries) * len(entries) + np.repeat(
            np.arange(len(entries)), lengths
        )
        postings, tf = np.unique(occurrences, return_counts=True)
        terms, self.entries = np.divmod(postings, len(entries))
        self.starts = np.searchsorted(terms, np.arange(len(idf) + 1))
        scores = (
            idf[terms]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[self.entries] / mean_length))
        )
        self.scores = scores / np.bincount(self.entries, scores)[self.entries]
        self.term_maxima = _maxima(terms, self.scores, len(idf))

        n_blocks = -(-len(entries) // BLOCK_ENTRIES)
        term_blocks, term_block_idx = np.unique(
            terms * n_blocks + self.entries // BLOCK_ENTRIES, return_inverse=True
        )
        self.block_maxima = _maxima(term_block_idx, self.scores, len(term_blocks))[
            term_block_idx
        ]

        # Each entry's scores sum to 1, so subtracting the entry id from the global cumsum gives a per-entry cumsum.
        order = np.lexsort((idf[terms], self.entries))
        is_frequent = np.zeros(len(postings), bool)
        is_frequent[order] = (
            np.cumsum(self.scores[order]) - self.entries[order]
            <= _GRANTED_SHARE * threshold
        )
        base_scores = np.bincount(self.entries, self.scores * is_frequent)
        self.block_grants = _maxima(
            np.arange(len(entries)) // BLOCK_ENTRIES, base_scores, n_blocks
        )
        bounds = _maxima(term_block_idx, self.scores * ~is_frequent, len(term_blocks))
        bound_terms, self.bound_blocks = np.divmod(term_blocks[bounds > 0], n_blocks)
        self.bounds = bounds[bounds > 0]
        self.bound_starts = np.searchsorted(bound_terms, np.arange(len(idf) + 1))

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) that meets the threshold. Query ``queries[i]`` contains ``terms[i]``."""
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        for query, live_blocks in groupby(
            self._live_blocks(queries, terms), itemgetter(0)
        ):
            start, end = np.searchsorted(queries, [query, query + 1])
            for entry, score in self._wand(
                terms[start:end].tolist(), [block for _, block in live_blocks]
            ):
                yield query, entry, score

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (query, block) pairs whose score upper bound meets the threshold, in sorted order."""
        n_blocks = len(self.block_grants)
        sizes = np.diff(self.bound_starts)[terms]
        batch_size = max(1, _SUMS_PER_BATCH // n_blocks)
        for start in range(0, queries.max(initial=-1) + 1, batch_size):
            batch = slice(*np.searchsorted(queries, [start, start + batch_size]))
            bound_idx = concat_ranges(self.bound_starts[terms[batch]], sizes[batch])
            flat_idx = (
                np.repeat((queries[batch] - start) * n_blocks, sizes[batch])
                + self.bound_blocks[bound_idx]
            )
            sums = np.bincount(
                flat_idx, self.bounds[bound_idx], batch_size * n_blocks
            ).reshape(batch_size, n_blocks)
            query_idx, block_idx = np.nonzero(
                sums + self.block_grants >= self.threshold
            )
            yield from zip(
                (query_idx + start).tolist(), block_idx.tolist(), strict=True
            )

    def _wand(
        self, terms: list[int], live_blocks: list[int]
    ) -> Iterator[tuple[int, float]]:
        """Advance one cursor per term through its posting list, scoring only entries that survive pruning."""
        arrays = (
            self.starts,
            self.entries,
            self.scores,
            self.term_maxima,
            self.block_maxima,
        )
        starts, entries, scores, term_maxima, block_maxima = map(memoryview, arrays)

        def seek_cursors(entry: int, term_ids: list[int]) -> list[tuple[int, int, int]]:
            """Return (entry, position, term) for each term's first posting at or after ``entry``, if any."""
            positions = (
                (bisect_left(entries, entry, starts[term], starts[term + 1]), term)
                for term in term_ids
            )
            return sorted(
                (entries[pos], pos, term)
                for pos, term in positions
                if pos < starts[term + 1]
            )

        target = 0
        while (next_live := bisect_left(live_blocks, target // BLOCK_ENTRIES)) < len(
            live_blocks
        ):
            cursors = seek_cursors(
                max(target, live_blocks[next_live] * BLOCK_ENTRIES), terms
            )
            pivot_idx = bisect_left(
                list(accumulate(term_maxima[term] for _, _, term in cursors)),
                self.threshold,
            )
            if pivot_idx == len(cursors):
                return
            pivot = cursors[pivot_idx][0]
            block_end = (pivot // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES
            leading = seek_cursors(
                pivot, [term for entry, _, term in cursors if entry <= pivot]
            )
            if (
                sum(block_maxima[pos] for entry, pos, _ in leading if entry < block_end)
                < self.threshold
            ):
                target = min(
                    [block_end, *(entry for entry, _, _ in cursors if entry > pivot)]
                )
                continue
            if (
                score := sum(scores[pos] for entry, pos, _ in leading if entry == pivot)
            ) >= self.threshold:
                yield pivot, score
            target = pivot + 1


def _maxima(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    maxima = np.zeros(n_groups)
    np.maximum.at(maxima, groups, values)
    return maxima
