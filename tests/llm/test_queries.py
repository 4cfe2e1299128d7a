"""Tests for the built-in corpus queries and the corpus pipeline, run on the sample tables."""

import hashlib
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adtally.llm import queries
from adtally.llm.__main__ import main
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    prose,
    table,
)
from tests.llm.test_credentials import plain_spans
from tests.llm.test_simhash import compute_reference_components, plain_fingerprint
from tests.support import collect_dicts, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_rows_by_key(data_dir, name, key="doc_id"):
    return {
        row[key]: row
        for row in pq.read_table(f"{data_dir}/{name}").sort_by(key).to_pylist()
    }


@pytest.fixture(scope="module")
def docs(sample):
    return read_rows_by_key(sample, "documents.parquet")


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_documents(spark, large_sample, query, label):
    labels = read_rows_by_key(large_sample, "labels.parquet")
    rows = collect_dicts(query(spark, large_sample))
    assert len(rows) == pq.read_metadata(f"{large_sample}/documents.parquet").num_rows
    for value in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"], {}).get(label) == value
        ]
        assert np.mean([row["predicted"] == value for row in held_out_rows]) > 0.93


def test_toxicity_auc_with_small_training_set(spark, sample):
    labels = read_rows_by_key(sample, "labels.parquet")
    rows = [
        row
        for row in collect_dicts(queries.toxicity_scores(spark, sample))
        if row["held_out"]
    ]
    clean_scores, toxic_scores = (
        [
            row["score"]
            for row in rows
            if labels.get(row["doc_id"], {}).get("toxic") == value
        ]
        for value in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.96


def test_language_detection_accuracy_on_held_out_documents(spark, sample, docs):
    rows = collect_dicts(queries.document_languages(spark, sample))
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.99
    )


def test_simhash_groups(spark, sample, docs):
    rows = collect_sorted_tuples(queries.simhash_groups(spark, sample))
    assert [row[1] for row in rows[::10]] == [
        f"{plain_fingerprint(docs[row[0]]['text']):016x}" for row in rows[::10]
    ]
    assert [row[2] for row in rows] == [
        rows[i][0]
        for i in compute_reference_components([int(row[1], 16) for row in rows])
    ]


def test_secret_findings(spark, sample, docs):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == secret_type for span in spans)
            for secret_type in ("assign", "access", "hex")
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = collect_sorted_tuples(queries.secret_findings(spark, sample).drop("spans"))
    assert actual == [
        (doc_id, *summarize_spans(plain_spans(doc["text"], whole_matches=True)))
        for doc_id, doc in docs.items()
    ]


def test_assignment_span_starts_at_key(spark, tmp_path):
    # These are fake credentials used only for testing.
    cases = {
        '😀 Token = "0123456789abcdef"': ("assign:2:27,hex:11:27",) * 2,
        "0123456789abcdeapi_key:AKIAMADEUP01MADEUP": (
            "hex:0:16,assign:15:41,access:23:41",
        )
        * 2,
        "user=secret=madeUpmadeUp": ("assign:5:24", "assign:5:24,user:5:11"),
        "user=ann token=madeUp": ("", "user:5:8,weak_assign:15:21"),
        None: ("", ""),
    }
    make_documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_tuples(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    )
    expected = [
        (hashlib.sha256(base_spans.encode()).hexdigest(), spans)
        for base_spans, spans in cases.values()
    ]
    assert [row[1:] for row in actual] == expected


def test_packing_plan(spark, sample, docs):
    rows = collect_sorted_tuples(queries.packing_plan(spark, sample))
    expected = [
        (
            doc_id,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            len(token_ids) + 1,
        )
        for doc_id, token_ids in zip(
            docs, reference_token_ids(doc["text"] for doc in docs.values()), strict=True
        )
        for start in range(0, len(token_ids) + 1, 2048)
        for chunk in [[*token_ids, 1][start : start + 2048]]
    ]
    assert [row[:5] for row in rows] == expected
    assert sum(row[2] for row in rows) > 0.99 * 2048 * len({row[5] for row in rows})


def test_nearest_neighbours(spark, large_sample):
    rows = read_rows_by_key(large_sample, "embeddings.parquet", "vec_id")
    vec_ids, vectors = np.array(list(rows)), np.array(
        [row["embedding"] for row in rows.values()]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(vec_ids, vectors, strict=True)
        if query_id % 50 == 0
        for neighbour_id in [
            vec_id
            for vec_id in vec_ids[np.argsort(-vectors @ vector)[:6]]
            if vec_id != query_id
        ][:5]
    }
    actual = set(
        collect_sorted_tuples(
            queries.nearest_neighbours(spark, large_sample), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_cli_writes_query_output(spark, sample, docs, tmp_path):
    main(
        [
            "token_length_histogram",
            "--input",
            sample,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert sum(
        row["documents"] for row in read_rows_by_key(tmp_path, "out", "length").values()
    ) == len(docs)


def test_pipeline_applies_every_stage(spark, sample, docs, tmp_path):
    chunks_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    language_filtered, deduplicated, decontaminated, redacted = (
        read_rows_by_key(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert len(language_filtered) > 0.99 * len(docs) and all(
        docs[doc_id] == row for doc_id, row in language_filtered.items()
    )
    assert (
        0.8 * len(docs)
        < len(deduplicated)
        == len({row["text"] for row in deduplicated.values()})
    )

    benchmark_texts = [
        row["text"]
        for row in read_rows_by_key(sample, "benchmark.parquet", "item_id").values()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, row in deduplicated.items()
        if any(text in row["text"] for text in benchmark_texts)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & decontaminated.keys()
        and len(deduplicated) - len(decontaminated) < len(contaminated_ids) + 4
    )

    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    for doc_id, row in redacted.items():
        assert not plain_spans(row["text"]) and row["n_chars"] == len(row["text"])
        assert row == docs[doc_id] or plain_spans(docs[doc_id]["text"])
    lengths = [
        len(token_ids) + 1
        for token_ids in reference_token_ids(row["text"] for row in redacted.values())
    ]
    assert collect_sorted_tuples(chunks_df.groupBy("doc_id").sum("length")) == list(
        zip(redacted, lengths, strict=True)
    )


@pytest.mark.parametrize(
    "texts",
    [[], [prose(1), prose(1), prose(2), *EDGE_CASE_TEXTS[:4]]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, texts):
    rows = [
        (doc_id, text, "aa" if text else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    table(spark, DOCUMENTS_SCHEMA, rows * 2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, "item_id long, text string", [(1, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
    ) == ([(0,), (2,)] if texts else [])
