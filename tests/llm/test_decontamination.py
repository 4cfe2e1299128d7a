"""Tests for BM25 retrieval against brute-force scoring and for leak detection in synthetic documents."""

from collections import Counter

import numpy as np
import pytest

from adtally.llm import bm25, decontamination
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import collect_dicts, collect_sorted_tuples

QUESTION = prose(100, 24)
ANSWER = prose(101, 12)
LONG_ITEM = prose(102, 300)
BENCHMARK_ITEMS = [
    (1, f"{QUESTION}? {ANSWER}."),
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, ""),
    (5, "ka lo"),
]
BENCHMARK_ITEMS += [
    (None, prose(103, 20)),
    *((seed, prose(seed, 30)) for seed in range(200, 240)),
]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.95])
def test_wand_returns_exactly_the_entries_above_the_threshold(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 300 for _ in range(101)]
    idf = np.log(
        1
        + 101
        / (
            0.5
            + np.bincount(np.concatenate(list(map(np.unique, entries))), minlength=300)
        )
    )
    queries = [rng.zipf(1.3, rng.integers(0, 80)) % 300 for _ in range(80)] + entries[
        :10
    ]

    def compute_bm25(entry, query):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / 15)
        return sum(
            idf[term] * count / (count + length_norm)
            for term, count in Counter(entry).items()
            if term in query
        )

    scores = {
        (query_id, entry_id): compute_bm25(entry, set(query))
        / compute_bm25(entry, set(entry))
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
    }
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    matches = bm25.InvertedIndex(entries, idf, 15, threshold).search(
        query_ids, np.concatenate(queries)
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in matches
    } == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [decontamination.SHARD_WORDS, 600])
def test_detects_injected_leaks_without_false_positives(spark, shard_words):
    edited_words = f"{QUESTION} {ANSWER}".split()
    edited_words[5:6], edited_words[20:20] = ["changed"], ["put", "in"]
    leaks = [
        *(
            (f"{prose(seed, seed)} {QUESTION} {ANSWER} {prose(seed + 1, 90)}", 1)
            for seed in range(0, 200, 7)
        ),
        (f"{prose(1, 30_000)} {QUESTION.upper().replace(' ', ' | ')}\n{ANSWER}", 1),
        (" ".join(edited_words), 1),
        (f"{prose(2)} {QUESTION}", 1),
        (f"{prose(3, 500)} {LONG_ITEM} {prose(4)} {LONG_ITEM}", 2),
        (prose(103, 20), None),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(reversed(edited_words)),
        ANSWER,
        *(prose(seed, 400) for seed in range(300, 340)),
    ]
    docs_df = make_documents(spark, [text for text, _ in leaks] + clean_texts)
    items_df = table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    matches = sorted(
        collect_dicts(
            decontamination.find_leaks(docs_df, items_df, shard_words=shard_words)
        ),
        key=lambda r: r["doc_id"],
    )
    assert [(row["doc_id"], row["item_id"]) for row in matches] == [
        (doc_id, item_id) for doc_id, (_, item_id) in enumerate(leaks)
    ]
    *full_matches, edited_match, question_only_match, long_item_match, _ = matches
    assert {
        (row["bm25"], row["overlap"]) for row in [*full_matches, long_item_match]
    } == {(1.0, 1.0)}
    assert 0.8 < edited_match["overlap"] < 1
    assert (
        question_only_match["question_overlap"] == 1
        and question_only_match["answer_overlap"] < 0.4
    )


def test_detects_short_question_without_its_long_answer(spark):
    question, answer = prose(110, 7), prose(111, 55)
    items_df = table(
        spark,
        "item_id long, text string",
        [*BENCHMARK_ITEMS, (6, f"{question}? {answer}.")],
    )
    docs_df = make_documents(
        spark,
        [
            question,
            f"{'filler ' * 125}{question}",
            " ".join(reversed(question.split())),
        ],
    )
    leaks_df = decontamination.find_leaks(docs_df, items_df)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "question_overlap") == [
        (0, 6, 1.0),
        (1, 6, 1.0),
    ]


@pytest.mark.parametrize("length", [300, 320])
def test_detects_long_item_excerpt_at_any_offset(spark, length):
    words = prose(112, length).split()
    excerpts = [words[start : start + 100] for start in range(length - 99)]
    contaminated_texts = [
        f"{prose(seed, seed)} {' '.join(excerpt)} {prose(1, 20)}"
        for seed, excerpt in enumerate(excerpts, 400)
    ]
    clean_texts = [" ".join(reversed(excerpts[0])), " ".join(words[:10])]
    items_df = table(
        spark, "item_id long, text string", [*BENCHMARK_ITEMS, (6, " ".join(words))]
    )
    leaks_df = decontamination.find_leaks(
        make_documents(spark, contaminated_texts + clean_texts), items_df
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, 6) for doc_id in range(len(contaminated_texts))
    ]


def test_contaminated_documents_are_dropped(spark):
    docs_df = make_documents(
        spark,
        [f"{QUESTION} {ANSWER}"] * 3 + [prose(1), prose(1), None],
        [1, 1, None, 2, 2, 3],
    )
    items_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", QUESTION, ANSWER)],
    )
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,), (2,), (3,)]


def test_handles_empty_corpus_or_benchmark(spark):
    items_df = table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    assert (
        decontamination.drop_contaminated(make_documents(spark, []), items_df).count()
        == 0
    )
    assert decontamination.drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), items_df.limit(0)
    ).count() == len(EDGE_CASE_TEXTS)
