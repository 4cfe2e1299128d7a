"""Tests for token encoding, counting and packing against the reference tokenizer and a naive first-fit packer."""

import math
import random
import struct
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from adtally.llm import packing, token_counts, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    prose,
    table,
    tokenizer_path,
)
from tests.support import collect_dicts, collect_sorted_tuples

SAMPLE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> ΟΔΟΣ 'll  3.14 x",
    *(prose(seed, seed**2 % 90) for seed in range(60)),
]


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("memo_bytes", [0, tokens.MEMO_BYTES])
def test_encoder_matches_reference_tokenizer(name, by_words, memo_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", memo_bytes)
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85 '.,!sSÉßΣİe7😀́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "re",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    encoder = tokens.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.is_word_level == by_words
    for batch in (texts[:300], texts[200:]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == reference_token_ids(batch, name)


def test_histogram_statistics_match_document_lengths(spark):
    lengths = sorted(map(len, reference_token_ids(SAMPLE_TEXTS * 2)))
    histogram_df = token_counts.compute_length_histogram(
        make_documents(spark, SAMPLE_TEXTS * 2, [None] * len(lengths))
    )
    assert collect_sorted_tuples(histogram_df) == [
        (
            length,
            lengths.count(length),
            sum(doc_length >= length for doc_length in lengths),
            sum(doc_length for doc_length in lengths if doc_length >= length),
            len(lengths),
            sum(lengths),
            sum(doc_length <= length for doc_length in lengths) / len(lengths),
            sum(min(doc_length, length) for doc_length in lengths),
        )
        for length in sorted(set(lengths))
    ]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    limits = [0, 1, 77, 4096, 10**6]
    assert collect_sorted_tuples(
        token_counts.compute_length_quantiles(histogram_df, quantiles)
    ) == [
        (
            quantile,
            lengths[max(math.ceil(Fraction(str(quantile)) * len(lengths)), 1) - 1],
        )
        for quantile in quantiles
    ]
    retained_tokens = {
        limit: sum(min(doc_length, limit) for doc_length in lengths) for limit in limits
    }
    assert collect_sorted_tuples(
        token_counts.compute_truncation_totals(histogram_df, limits)
    ) == [
        (
            limit,
            sum(doc_length > limit for doc_length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]


def test_first_fit_packer_matches_linear_scan():
    rng, packer, sequence_lengths = random.Random(0), packing.FirstFitPacker(100), []
    for length in sorted((rng.randint(1, 100) for _ in range(700)), reverse=True):
        first_fit_index = next(
            (i for i, used in enumerate(sequence_lengths) if used + length <= 100),
            len(sequence_lengths),
        )
        sequence_lengths += [0] * (first_fit_index == len(sequence_lengths))
        assert packer.place(length) == (
            first_fit_index,
            sequence_lengths[first_fit_index],
        )
        sequence_lengths[first_fit_index] += length
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(101)


def test_documents_round_trip_through_packed_sequences(spark):
    packed_df = packing.pack_documents(make_documents(spark, SAMPLE_TEXTS), capacity=96)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(
            packing.assemble_sequences(packed_df, capacity=96, pad_id=7)
        )
    }
    restored_tokens = defaultdict(list)
    used_offsets = defaultdict(list)
    for chunk in sorted(
        collect_dicts(packed_df), key=lambda row: (row["doc_id"], row["start"])
    ):
        assert chunk["start"] == len(
            restored_tokens[chunk["doc_id"], chunk["doc_tokens"]]
        )
        token_ids = struct.unpack_from(
            f"<{chunk['length']}I",
            sequences[chunk["sequence_id"]]["ids"],
            4 * chunk["offset"],
        )
        restored_tokens[chunk["doc_id"], chunk["doc_tokens"]] += token_ids
        used_offsets[chunk["sequence_id"]] += range(
            chunk["offset"], chunk["offset"] + chunk["length"]
        )
    assert restored_tokens == {
        (doc_id, len(token_ids) + 1): [*token_ids, 1]
        for doc_id, token_ids in enumerate(reference_token_ids(SAMPLE_TEXTS))
    }
    for sequence_id, sequence in sequences.items():
        num_tokens = sequence["tokens"]
        assert sorted(used_offsets[sequence_id]) == list(range(num_tokens))
        assert sequence["ids"][4 * num_tokens :] == struct.pack("<I", 7) * (
            0 if num_tokens.bit_count() == 1 else 96 - num_tokens
        )


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 1400), "kept") for doc_id in range(3000)]
    chunks_df = table(
        spark, "doc_id long, start long, length long, `group` string", rows
    )
    assignments = collect_sorted_tuples(
        packing.assign_chunks_to_sequences(chunks_df, groups=3)
    )
    assert assignments == collect_sorted_tuples(
        packing.assign_chunks_to_sequences(chunks_df.repartition(5), groups=3)
    )
    assert [row[:4] for row in assignments] == rows
    assert sum(row[2] for row in rows) > 0.99 * 2048 * len(
        {row[4] for row in assignments}
    )


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    packed_df = packing.pack_documents(
        make_documents(spark, ["a", "a", None], [1, 1, None])
    )
    assert collect_sorted_tuples(
        packed_df, "doc_id", "length", "sequence_id", "offset"
    ) == [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)]


def test_handles_empty_input(spark):
    assert packing.pack_documents(make_documents(spark, [])).count() == 0
    assert token_counts.compute_length_histogram(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("texts", "ids"),
    [
        ([f"text {i}" for i in range(400)], [None, 7] * 200),
        (["one text"] * 400, range(400)),
    ],
    ids=["shared ids", "copies"],
)
def test_duplicate_ids_or_texts_do_not_skew_packing_groups(spark, texts, ids):
    packed_df = packing.assign_chunks_to_sequences(
        packing.chunk_documents(make_documents(spark, texts, ids)), groups=8
    )
    sizes = [
        size
        for _, size in collect_sorted_tuples(packed_df.groupBy("sequence_id").count())
    ]
    assert len(sizes) == 8 and sum(sizes) == 400 and max(sizes) < 80
