"""Benchmark contamination detection for training documents.

Benchmark items are added to a BM25 index, both in full and as questions only. Every passage of every document is run as
a query, and each item that scores above a threshold is verified by aligning its question, its answer and, for long
items, each of its chunks with that region of the document. Words are lowercased and stripped of punctuation, so
reformatted or lightly edited copies are also detected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    log,
    nullif,
    pmod,
    regexp_extract,
    size,
    substr,
    xxhash64,
)

from adtally.llm.bm25 import InvertedIndex
from adtally.llm.corpus import DocumentSet
from adtally.llm.texts import (
    Words,
    map_texts,
    lookup_indices,
    sanitize_text,
    extract_words,
)
from adtally.llm.workers import broadcast_model
from adtally.session import materialize, materialize_with_metrics

# Items are indexed in chunks of at most this many words. Document passages are sliding windows with this stride and
# twice this length, so a copied chunk always falls within a single passage.
STRIDE_WORDS = 64
# Maximum number of benchmark words held by a worker, give or take one item. A larger benchmark takes several passes.
SHARD_WORDS = 2_000_000

# Alignment penalty per skipped document word, as a fraction of the item's mean word weight.
_GAP_PENALTY = 0.2
_METRIC_TYPES = {
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "overlap": "double",
    "first_word": "long",
    "end_word": "long",
}


@dataclass(frozen=True)
class Thresholds:
    """Retrieval and verification thresholds.

    An item is retrieved if a passage's normalised score for the item, one of its chunks or its question reaches
    ``bm25``. It counts as leaked if the document contains, in order, ``overlap`` of the whole item,
    ``question_overlap`` of its question or ``part_overlap`` of one chunk of a long item, with words weighted by IDF.
    Items, questions and chunks shorter than ``min_words`` could match by chance, so they do not count on their own.
    """

    bm25: float = 0.4
    overlap: float = 0.5
    question_overlap: float = 0.8
    min_words: int = 6
    part_overlap: float = 0.8


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Thresholds = Thresholds(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per (``docs`` row, leaked item) pair. Uncontaminated documents produce no rows.

    ``items`` has item_id, and either question and answer columns or a single text column. The result has doc_id,
    item_id, bm25, question_overlap, answer_overlap (null without an answer), overlap, and the word range searched in
    the document. Null and empty texts match nothing, items are deduplicated, and other columns are ignored.
    """
    texts = items.select("item_id", *extract_question_and_answer(items)).distinct()
    qa_words = texts.select(
        "item_id",
        extract_words("question").alias("question"),
        extract_words("answer").alias("answer"),
    )
    tokenized = qa_words.select(
        "item_id",
        concat("question", "answer").alias("words"),
        size("question").alias("asked"),
    )
    tokenized = materialize(tokenized).filter(
        size("words") >= max(1, thresholds.min_words)
    )
    tokenized, stats = materialize_with_metrics(
        tokenized,
        items=count("*"),
        words=coalesce(F.sum(size("words")), lit(0)),
        entries=F.sum(ceil(size("words") / STRIDE_WORDS)),
    )
    n_shards = math.ceil(stats["words"] / shard_words)
    fields = {
        "item_id": items.schema["item_id"].dataType.simpleString(),
        **_METRIC_TYPES,
    }
    leaks_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>>"
    if not n_shards:
        return docs.limit(0).select("doc_id", inline(array().cast(leaks_type)))

    tokenized = tokenized.withColumn(
        "shard", pmod(xxhash64("item_id", "words"), n_shards)
    )
    idf = log(1 + (stats["items"] - count("*") + 0.5) / (count("*") + 0.5))
    occurrences = tokenized.select(
        "shard", explode(array_distinct("words")).alias("term")
    )
    terms = materialize(
        occurrences.groupBy("term").agg(
            idf.alias("idf"), collect_set("shard").alias("shards")
        )
    )

    def find_shard_leaks(shard: int) -> Iterator[DataFrame]:
        if len(shard_items := tokenized.filter(col("shard") == shard).toArrow()):
            shard_terms = (
                terms.filter(array_contains("shards", shard))
                .select("term", "idf")
                .toArrow()
            )
            detector = broadcast_model(
                _LeakDetector(
                    shard_items,
                    shard_terms,
                    stats["words"] / stats["entries"],
                    thresholds,
                )
            )
            leaks = docs.select(
                "doc_id",
                inline(
                    map_texts(lambda batch: detector.value.leaks(batch), leaks_type)
                ),
            )
            yield materialize(leaks)

    return reduce(
        DataFrame.union,
        (leaks for shard in range(n_shards) for leaks in find_shard_leaks(shard)),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop documents that contain a leaked item, preserving all columns. Rows that share an id are dropped together."""
    return DocumentSet(find_leaks(docs, items, thresholds)).removed_from(docs)


def extract_question_and_answer(items: DataFrame) -> list[Column]:
    """Return the question and answer columns.

    For a single text column, the answer is whatever follows the last "?" or "Answer:", or else the last sentence.
    """
    if {"question", "answer"} <= set(items.columns) and "text" not in items.columns:
        return [sanitize_text(name).alias(name) for name in ("question", "answer")]
    text = sanitize_text()
    prefixes = (
        regexp_extract(text, pattern, 0)
        for pattern in (r"(?s)^.*(?:\?|\bAnswer:)", r"(?s)^.*[.!]\s+(?=\S)")
    )
    question = coalesce(*(nullif(prefix, lit("")) for prefix in prefixes), text)
    return [
        question.alias("question"),
        substr(text, length(question) + 1).alias("answer"),
    ]


def compute_alignment_score(
    words: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the weighted fraction of ``words`` that appear in order in ``region``, minus a gap penalty."""
    gap_costs = _GAP_PENALTY * weights.mean() * np.arange(len(region) + 1)
    scores = np.zeros(len(region) + 1)
    for word, weight in zip(words, weights, strict=True):
        np.maximum(scores[1:], scores[:-1] + weight * (region == word), out=scores[1:])
        scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
    return min(1.0, round(scores.max() / weights.sum(), 9))


def _split_overlapping_chunks(words: np.ndarray) -> list[np.ndarray]:
    """Split into even chunks plus one across each boundary, so any excerpt of 1.5 strides contains a whole chunk."""
    chunks = np.array_split(words, -(-len(words) // STRIDE_WORDS))
    return chunks + [
        np.concatenate([left[len(left) // 2 :], right[: len(right) // 2]])
        for left, right in pairwise(chunks)
    ]


class _LeakDetector:
    """Retrieval and verification for one shard of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        mean_length: float,
        thresholds: Thresholds,
    ):
        terms = terms.sort_by("term")
        words = items["words"].combine_chunks()
        self.thresholds = thresholds
        self.terms = terms["term"].combine_chunks()
        self.idf = terms["idf"].to_numpy()
        self.item_ids = items["item_id"].combine_chunks()
        self.asked = items["asked"].to_pylist()
        self.words = lookup_indices(words.flatten(), self.terms)
        self.bounds = words.offsets.to_numpy()
        entries = [self._entries_of(item) for item in range(len(items))]
        self.item_of_entry = np.repeat(np.arange(len(items)), list(map(len, entries)))
        self.index = InvertedIndex(
            [entry for group in entries for entry in group],
            self.idf,
            mean_length,
            thresholds.bm25,
        )

    def leaks(self, texts: pa.StringArray) -> pa.ListArray:
        words = Words.of(texts)
        terms = lookup_indices(words.vocabulary, self.terms)[words.ids]
        best: dict[tuple[int, int], dict] = {}
        for text, item, start, end, bm25 in self._retrieve(words, terms):
            overlaps = self._verify(
                item, terms[words.bounds[text] + start : words.bounds[text] + end]
            )
            if overlaps and overlaps["overlap"] > best.get((text, item), {}).get(
                "overlap", 0
            ):
                best[text, item] = overlaps | {
                    "bm25": min(1.0, round(bm25, 9)),
                    "first_word": start,
                    "end_word": end,
                }
        text_idx, item_idx = np.array(list(best), np.int64).reshape(-1, 2).T
        fields = {
            name: pa.float64() if dtype == "double" else pa.int64()
            for name, dtype in _METRIC_TYPES.items()
        }
        metrics = pa.array(best.values(), pa.struct(fields))
        leaks = pa.StructArray.from_arrays(
            [self.item_ids.take(item_idx), *metrics.flatten()], ["item_id", *fields]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32), leaks
        )

    def _words_of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item] : self.bounds[item + 1]]

    def _entries_of(self, item: int) -> list[np.ndarray]:
        """Return an item's index entries. The question is also indexed alone, as a long answer dominates the score."""
        words = self._words_of(item)
        question_len = self.asked[item]
        index_question = max(1, self.thresholds.min_words) <= question_len < len(words)
        return _split_overlapping_chunks(words) + (
            _split_overlapping_chunks(words[:question_len]) if index_question else []
        )

    def _retrieve(self, words: Words, terms: np.ndarray) -> list[list]:
        """Query every passage and merge nearby hits on an item into [text, item, start, end, score] regions."""
        n_passages = np.maximum(-(-words.counts // STRIDE_WORDS) - 1, 1)
        offsets = np.cumulative_sum(n_passages, include_initial=True)
        positions = np.flatnonzero(terms >= 0)
        text_idx = words.owners[positions]
        stride_idx = (positions - words.bounds[text_idx]) // STRIDE_WORDS
        # Each word belongs to the passage starting at its stride and to the previous passage, where these exist.
        queries = np.concatenate(
            [
                np.maximum(stride_idx - 1, 0),
                np.minimum(stride_idx, n_passages[text_idx] - 1),
            ]
        )
        hits = self.index.search(
            queries + np.tile(offsets[text_idx], 2), np.tile(terms[positions], 2)
        )

        query_to_text = np.repeat(np.arange(len(n_passages)), n_passages)
        regions: list[list] = []
        for text, item, query, score in sorted(
            (query_to_text[q], self.item_of_entry[e], q, s) for q, e, s in hits
        ):
            passage_start = (query - offsets[text]) * STRIDE_WORDS
            margin = len(self._words_of(item))
            start = max(passage_start - margin, 0)
            end = min(passage_start + 2 * STRIDE_WORDS + margin, words.counts[text])
            if (
                regions
                and regions[-1][:2] == [text, item]
                and end - regions[-1][2] <= 4 * (STRIDE_WORDS + margin)
            ):
                regions[-1][3:] = end, max(regions[-1][4], score)
            else:
                regions.append([text, item, start, end, score])
        return regions

    def _verify(self, item: int, region: np.ndarray) -> dict[str, float | None] | None:
        """Return the item's overlap scores against a document region, or None if they do not indicate a leak."""
        question, answer = np.split(self._words_of(item), [self.asked[item]])
        scores = [
            compute_alignment_score(part, self.idf[part], region) if len(part) else None
            for part in (question, answer)
        ]
        weights = [self.idf[question].sum(), self.idf[answer].sum()]
        overlap = round(
            np.average([score or 0 for score in scores], weights=weights), 9
        )
        question_leaked = (
            len(question) >= max(1, self.thresholds.min_words)
            and scores[0] >= self.thresholds.question_overlap
        )
        if (
            overlap < self.thresholds.overlap
            and not question_leaked
            and not self._has_part(item, region)
        ):
            return None
        return {
            "question_overlap": scores[0],
            "answer_overlap": scores[1],
            "overlap": overlap,
        }

    def _has_part(self, item: int, region: np.ndarray) -> bool:
        """Return whether the item is longer than one stride and the region matches one of its chunks."""
        words = self._words_of(item)
        return len(words) > STRIDE_WORDS and any(
            compute_alignment_score(chunk, self.idf[chunk], region)
            >= self.thresholds.part_overlap
            for chunk in _split_overlapping_chunks(words)
            if len(chunk) >= self.thresholds.min_words
        )
