"""Tests for SimHash and the Hamming trie join against pure-Python reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from adtally.llm import simhash
from adtally.llm.hamming_trie import find_spanning_edges
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import collect_sorted_tuples


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or (
        [words] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance=3):
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            component_ids[a] != component_ids[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_fingerprints_and_groups_match_reference(spark):
    long_text = prose(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " tail",
        "Two Words",
        "two\x0bwords",
        "a b c d",
        "É b c",
        "é b c",
    ]
    expected = list(map(plain_fingerprint, texts))
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(make_documents(spark, texts))
    ) == [
        (doc_id, signed(bits), component_id)
        for doc_id, (bits, component_id) in enumerate(
            zip(expected, compute_reference_components(expected), strict=True)
        )
    ]


@pytest.mark.parametrize(
    ("distance", "task_fingerprints"), [(3, 50_000), (3, 40), (0, 50_000), (5, 50_000)]
)
def test_trie_clustering_matches_all_pairs_comparison(
    spark, distance, task_fingerprints
):
    rng = random.Random(distance)
    fingerprints = [
        0,
        7,
        2**64 - 1,
        2**63,
        *(flip_random_bits(rng, 2**63 + 99, rng.randint(2, 5)) for _ in range(300)),
    ]
    for _ in range(60):
        chain = [rng.getrandbits(64)]
        for _ in range(8):
            chain.append(
                flip_random_bits(
                    rng, chain[-1], rng.choice([distance, distance, distance + 1])
                )
            )
        fingerprints += chain
    rng.shuffle(fingerprints)
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    components_df = simhash.cluster_fingerprints(
        fingerprints_df, distance, task_fingerprints
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == list(
        enumerate(compute_reference_components(fingerprints, distance))
    )


def test_spanning_edge_count_is_linear_for_dense_cluster(spark):
    cluster_df = table(spark, "fingerprint long", [(bits,) for bits in range(2048)])
    assert find_spanning_edges(cluster_df, 3).count() < 4 * 2048


def test_deduplication_keeps_one_document_per_group(spark, as_if_large):
    texts = [
        prose(1),
        prose(1),
        prose(2),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
        prose(1),
    ]
    docs_df = make_documents(spark, texts, [5, 4, 6, 6, 7, 8, 9, None, 5])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (4, prose(1)),
        (6, prose(2)),
        (8, None),
        (None, prose(3)),
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
