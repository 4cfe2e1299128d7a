"""Publisher audience similarity, using MinHash LSH to avoid an all-pairs comparison."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adtally.operators.facts import filter_known_users
from adtally.operators.pairs import count_shared_groups
from adtally.operators.skew import Lookup
from adtally.session import materialize

MIN_AUDIENCE = 3
MIN_JACCARD = Fraction(3, 10)

# A pair at the threshold collides in a band with probability >= 1/15, so 96 bands give 0.13% false negatives.
BANDS = 96
# Compute bands in batches to keep the aggregation within the 100-column limit for whole-stage codegen.
_BANDS_PER_BATCH = 16
# Prune candidates whose estimated similarity is more than this many standard errors below the threshold.
_SCREEN_STANDARD_ERRORS = 4


def find_similar_publishers(facts: DataFrame) -> DataFrame:
    """Find publisher pairs whose audiences have a Jaccard similarity of at least 0.3.

    Sketches are used only to generate candidates, whose overlap is then counted exactly.
    Rare false negatives are possible, but false positives are not.
    """
    visits = materialize(
        filter_known_users(facts)
        .filter("publisher_domain != ''")
        .select("publisher_domain", "user_id")
        .distinct()
    )
    candidates = Lookup(_find_candidate_pairs(_compute_signatures(visits)), ["smaller"])
    # Look up each user of the smaller audience in the larger one. The join key is unique in ``visits``.
    probes = candidates.join(visits.withColumnRenamed("publisher_domain", "smaller"))
    shared_users = probes.join(
        visits.withColumnRenamed("publisher_domain", "larger"),
        ["larger", "user_id"],
        "left_semi",
    )
    union_size = col("both_sizes") - col("shared_users")
    return (
        shared_users.groupBy("smaller", "larger", "both_sizes")
        .agg(count("*").alias("shared_users"))
        .filter(_meets_jaccard_threshold(col("shared_users"), union_size))
        .select(
            least("smaller", "larger").alias("publisher_a"),
            greatest("smaller", "larger").alias("publisher_b"),
            "shared_users",
            (col("shared_users") / union_size).alias("jaccard"),
        )
    )


def _compute_signatures(visits: DataFrame) -> DataFrame:
    """Compute each publisher's audience size and its minimum and maximum user hash per band.

    The minimum and maximum come from different users, so a placeholder id present on every site
    cannot cause a bucket collision on its own, as it would with independent minima.
    """
    hashes = [xxhash64("seed", lit(band)) for band in range(_BANDS_PER_BATCH)]
    min_max_hashes = array(
        *(
            struct(F.min(value).alias("low"), F.max(value).alias("high"))
            for value in hashes
        )
    )
    band_batches = (
        visits.withColumn("lot", explode(lit(list(range(BANDS // _BANDS_PER_BATCH)))))
        .withColumn("seed", xxhash64("lot", "user_id"))
        .groupBy("publisher_domain", "lot")
        .agg(count("*").alias("size"), min_max_hashes.alias("bands"))
        .filter(col("size") >= MIN_AUDIENCE)
    )
    sorted_batches = sort_array(collect_list(struct("lot", "bands")))
    return band_batches.groupBy("publisher_domain", "size").agg(
        flatten(sorted_batches["bands"]).alias("bands")
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Find pairs that share an LSH bucket and pass the audience size and signature similarity filters."""
    signature_lookup = Lookup(signatures, ["publisher_domain"])
    buckets = signature_lookup.table.select(
        "publisher_domain", explode("bands").alias("band")
    ).select("publisher_domain", xxhash64("band").alias("bucket"))
    pairs = count_shared_groups(buckets, "bucket", "publisher_domain")
    size_lookup = Lookup(signature_lookup.table.drop("bands"), ["publisher_domain"])
    for side in "ab":
        pairs = size_lookup.join(pairs, publisher_domain=side, size=f"size_{side}")
    # Filter on audience size first to prune most pairs before joining the large signature arrays.
    pairs = materialize(
        pairs.filter(
            _meets_jaccard_threshold(
                least("size_a", "size_b"), greatest("size_a", "size_b")
            )
        )
    )
    for side in "ab":
        pairs = signature_lookup.join(
            pairs, publisher_domain=side, bands=f"bands_{side}"
        ).drop("size")
    match_count = sum(
        size(array_intersect(f"bands_a.{field}", f"bands_b.{field}"))
        for field in ("low", "high")
    )
    standard_error = math.sqrt(MIN_JACCARD * (1 - MIN_JACCARD) / (2 * BANDS))
    a_is_smaller = col("size_a") <= col("size_b")
    return pairs.filter(
        match_count / (2 * BANDS)
        >= MIN_JACCARD - _SCREEN_STANDARD_ERRORS * standard_error
    ).select(
        when(a_is_smaller, col("a")).otherwise(col("b")).alias("smaller"),
        when(a_is_smaller, col("b")).otherwise(col("a")).alias("larger"),
        (col("size_a") + col("size_b")).alias("both_sizes"),
    )


def _meets_jaccard_threshold(intersection_size: Column, union_size: Column) -> Column:
    return (
        intersection_size * MIN_JACCARD.denominator
        >= union_size * MIN_JACCARD.numerator
    )
