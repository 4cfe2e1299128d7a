"""Event deduplication: detect duplicate event ids and keep the latest version of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, pmod, xxhash64

from adtally.operators.ordering import top_per_group
from adtally.operators.skew import Lookup, get_broadcast_threshold
from adtally.schemas import FACTS

# Each Bloom filter row holds a word index and a 64-bit word. Each id sets a few bits in one word.
_FILTER_ROW_BYTES, _BITS_PER_ID = 16, 4


def has_event_id() -> Column:
    """Return whether a fact has an event id. Facts without one are never treated as duplicates."""
    return col("event_id") != ""


def find_duplicate_ids(facts_df: DataFrame) -> Lookup:
    """Find event ids that occur more than once. The ``surplus`` measure counts the rows beyond one per id."""
    duplicates_df = (
        facts_df.filter(has_event_id()).groupBy("event_id").count().filter("count > 1")
    )
    return Lookup(
        duplicates_df, ["event_id"], surplus=expr("coalesce(sum(count - 1), 0)")
    )


def find_possibly_stored_ids(ids: Lookup, stored_df: DataFrame) -> Lookup:
    """Return the event ids that may already be stored, dropping those that are definitely new.

    Only hashes of the stored ids are shuffled. A collision is a harmless false positive that matches no row.
    """
    digest = xxhash64("event_id").alias("digest")
    stored_digests_df = stored_df.filter(has_event_id()).select(digest).distinct()
    return Lookup(
        ids.table.select("event_id", digest)
        .join(stored_digests_df, "digest", "left_semi")
        .drop("digest"),
        ids.keys,
    )


def split_by_bloom_filter(
    ids: Lookup, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches for the event ids and definite non-matches, without shuffling them.

    The Bloom filter fits the broadcast threshold for any number of ids, but its false positive rate rises as it fills.
    """
    num_words = max(
        1, get_broadcast_threshold(stored_df.sparkSession) // _FILTER_ROW_BYTES
    )
    word_index = pmod(xxhash64("event_id"), num_words)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, event_id) & 63)"
            for seed in range(_BITS_PER_ID)
        )
    )
    bloom_df = broadcast(
        ids.table.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_marks")
        )
    )
    might_match = (
        has_event_id()
        & (word_index == col("_word"))
        & (bitmask.bitwiseAND(col("_marks")) == bitmask)
    )
    return stored_df.join(bloom_df, might_match, "left_semi"), stored_df.join(
        bloom_df, might_match, "left_anti"
    )


def keep_latest_versions(
    facts_df: DataFrame, version_col: str, candidate_ids: Lookup | None = None
) -> DataFrame:
    """Deduplicate by event id, keeping the row with the highest ``version_col`` and all rows without an id.

    Ties are broken by the remaining columns, descending, so the result never depends on arrival order.
    If given, ``candidate_ids`` must contain every id that may have duplicates. When it is small enough
    to broadcast, all other rows skip the shuffle.
    """
    if candidate_ids and candidate_ids.fits_broadcast:
        candidates_df = candidate_ids.join(facts_df, "left_semi")
        passthrough_df = candidate_ids.join(facts_df, "left_anti")
    else:
        candidates_df = facts_df.filter(has_event_id())
        passthrough_df = facts_df.filter(~has_event_id())
    latest_first = [
        desc(name)
        for name in dict.fromkeys([version_col, *FACTS.names])
        if name != "event_id"
    ]
    return (
        top_per_group(candidates_df, ["event_id"], latest_first, 1)
        .drop("rank")
        .unionByName(passthrough_df)
    )
