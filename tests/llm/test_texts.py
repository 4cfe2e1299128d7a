"""Tests for the word splitting, batch slicing and sampling utilities shared by all operators."""

import unicodedata
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from adtally.llm.corpus import DocumentSet, held_out, sample_by_label
from adtally.llm.texts import SLICE_BYTES, Words, map_texts
from tests.llm.support import make_documents, table
from tests.support import collect_column, collect_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 _.\n\x0bé—漢。😀́ ")))
def test_words_are_runs_of_letters_and_digits(texts):
    def split_words(text):
        runs = groupby(
            text.lower(), lambda char: unicodedata.category(char)[0] in "LMN"
        )
        return ["".join(run) for is_word, run in runs if is_word]

    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert Words.of(sliced).lists().to_pylist() == list(map(split_words, texts))


def test_batch_slicing_keeps_texts_intact(spark):
    texts = ["a" * (SLICE_BYTES + 1), None, "é", "b" * SLICE_BYTES, ""]
    lengths_df = make_documents(spark, texts).select(
        "doc_id", map_texts(lambda batch: pc.utf8_length(batch), "int")
    )
    assert collect_sorted_tuples(lengths_df) == [
        (doc_id, len(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_tuples(
        malformed_df.select(map_texts(lambda batch: pc.utf8_upper(batch), "string"))
    ) == [("A�B",)]


def test_held_out_split_uses_doc_id_checksum(spark):
    ids_df = table(spark, "doc_id long", [(0,), (5,), (7,), (None,)])
    assert collect_sorted_tuples(ids_df.select("doc_id", held_out())) == [
        (0, False),
        (5, True),
        (7, True),
        (None, False),
    ]


def test_stratified_sample_is_capped_per_label_and_reweighted(spark):
    docs_df = make_documents(spark, [f"text {i}" for i in range(400)])
    labels_df = table(
        spark,
        "doc_id long, label int",
        [(n, int(n < 5)) for n in range(305)] + [(None, 1), (399, None)],
    )
    sample_df = sample_by_label(docs_df.union(docs_df), labels_df, per_label=10)
    assert collect_sorted_tuples(sample_df.groupBy("label", "weight").count()) == [
        (0, 30.0, 10),
        (1, 1.0, 5),
    ]
    assert collect_sorted_tuples(
        sample_by_label(docs_df.repartition(3), labels_df, 10)
    ) == collect_sorted_tuples(sample_df)


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="1000 different labels"):
        sample_by_label(
            make_documents(spark, []),
            spark.range(1000).selectExpr("id AS doc_id", "id AS label"),
            10,
        )


def test_document_set_matches_all_rows_with_same_id(spark):
    docs_df = make_documents(spark, "abcde", [1, 1, 2, None, None])
    doc_set = DocumentSet(table(spark, "doc_id long", [(1,), (1,), (None,)]))
    assert sorted(collect_column(doc_set.rows_in(docs_df), "text")) == [
        "a",
        "b",
        "d",
        "e",
    ]
    assert collect_column(doc_set.removed_from(docs_df), "text") == ["c"]
    assert doc_set.removed_from(docs_df).columns == docs_df.columns
