"""User journey analysis: sessions, funnels and conversion paths."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    unix_micros,
    when,
    xxhash64,
)

from adtally.functions.times import to_micros, seconds_between
from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates, top_per_group
from adtally.operators.rollup import fact_sums, cast_amounts_to_double, rollup_sums
from adtally.operators.skew import HotKeys, Lookup
from adtally.operators.timeline import VIEWER_KEY, event_time_micros
from adtally.session import materialize, materialize_with_metrics

SESSION_GAP = timedelta(minutes=30)
# Separates path steps, with a space on either side.
PATH_SEPARATOR = ">"
# Initial path prefix length for tie-breaking, and the factor by which it grows on each iteration.
_HEAD_CHARACTERS, _HEAD_GROWTH = 1024, 16


def sessions(facts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than ``gap`` of inactivity."""
    events = filter_known_users(facts)
    session_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("event_rows").alias("event_rows"),
    ]
    # Pre-aggregate into time buckets of length ``gap``, since events in one bucket always share a session.
    buckets = materialize(
        events.withColumns(
            {"start": col("event_time"), "end": col("event_time"), "event_rows": lit(1)}
        )
        .groupBy(
            "user_id",
            "campaign_id",
            floor(event_time_micros() / to_micros(gap)).alias("slot"),
        )
        .agg(*session_aggs, *fact_sums())
    )
    order_by = ["start", "campaign_id"]
    hot_keys = HotKeys.find(buckets, ["user_id"])
    buckets = with_running_aggregates(
        buckets,
        ["user_id"],
        order_by,
        inclusive=False,
        hot=hot_keys,
        last_seen=(F.max, col("end")),
    )
    is_same_session = unix_micros("start") - unix_micros("last_seen") <= to_micros(gap)
    new_session_start = when(~is_same_session.eqNullSafe(True), col("start"))
    return cast_amounts_to_double(
        with_running_aggregates(
            buckets,
            ["user_id"],
            order_by,
            hot=hot_keys,
            session_start=(F.max, new_session_start),
        )
        .groupBy("user_id", "session_start", "campaign_id")
        .agg(*session_aggs, *rollup_sums())
        .groupBy("user_id", "session_start")
        .agg(*session_aggs, count("*").alias("campaigns"), *rollup_sums())
        .withColumnRenamed("end", "session_end")
        .drop("start")
    )


def funnel(facts: DataFrame) -> DataFrame:
    """Compute each campaign's ordered impression-click-conversion funnel and the mean time to convert."""
    # A single aggregation keeps each user's first impression and the few clicks and conversions, without sorting.
    response_time = when(col("is_impression") == 0, col("event_time")).alias(
        "response_time"
    )
    steps = filter_known_users(facts, "impression", "click", "conversion").groupBy(
        *VIEWER_KEY, "event_type", response_time
    )
    steps = materialize(steps.agg(F.min("event_time").alias("time")))

    def add_funnel_step(
        users: DataFrame, previous_time_col: str, event_type: str, output_col: str
    ) -> DataFrame:
        responses = steps.filter(col("event_type") == event_type).select(
            *VIEWER_KEY, "time"
        )
        responders = users.join(
            responses.select(*VIEWER_KEY).distinct(), list(VIEWER_KEY), "left_semi"
        )
        later_responses = (
            Lookup(responders, VIEWER_KEY)
            .join(responses)
            .filter(col("time") >= col(previous_time_col))
        )
        return users.join(
            later_responses.groupBy(*VIEWER_KEY).agg(F.min("time").alias(output_col)),
            list(VIEWER_KEY),
            "left",
        )

    users = steps.filter("event_type = 'impression'").select(
        *VIEWER_KEY, col("time").alias("viewed_at")
    )
    users = add_funnel_step(users, "viewed_at", "click", "clicked_at")
    users = add_funnel_step(users, "clicked_at", "conversion", "converted_at")
    return users.groupBy("campaign_id").agg(
        count("*").alias("viewers"),
        count("clicked_at").alias("clickers"),
        count("converted_at").alias("converters"),
        avg(seconds_between("viewed_at", "converted_at")).alias(
            "mean_seconds_to_convert"
        ),
    )


def get_top_paths(facts: DataFrame, size: int = 10) -> DataFrame:
    """Return each campaign's most common ad format paths to first conversion, collapsing consecutive duplicates.

    Paths are grouped by a 128-bit digest of their text. Ties are broken on progressively longer prefixes of the
    remaining candidates, so very long paths, such as those from bots, are not built in full unless they are reported.
    """
    segments = materialize(_build_path_segments(facts))
    digest = array(*(bit_xor(xxhash64(lit(seed), "start", "piece")) for seed in (1, 2)))
    paths = materialize(
        segments.groupBy(*VIEWER_KEY)
        .agg(
            digest.alias("digest"),
            F.max(col("start") + length("piece")).alias("length"),
        )
        .groupBy("campaign_id", "digest", "length")
        .agg(count("*").alias("converters"), F.min("user_id").alias("user_id"))
    )
    top_paths = top_per_group(paths, ["campaign_id"], [desc("converters")], size)
    thresholds = Lookup(
        top_paths.groupBy("campaign_id").agg(F.min("converters").alias("bar")),
        ["campaign_id"],
    )
    candidates = thresholds.join(paths).filter("converters >= bar")
    prefix_length = _HEAD_CHARACTERS
    padded_path = array_join(
        sort_array(collect_list(struct("start", "piece")))["piece"], PATH_SEPARATOR
    )
    rank = F.rank().over(
        Window.partitionBy("campaign_id").orderBy(desc("converters"), "path_text")
    )
    while True:
        candidate_lookup = Lookup(
            candidates.select(*VIEWER_KEY, "converters", "length"), VIEWER_KEY
        )
        prefixes = (
            candidate_lookup.join(segments.filter(col("start") <= prefix_length + 1))
            .groupBy(*candidate_lookup.table.columns)
            .agg(
                substring(
                    padded_path,
                    2,
                    least(col("length") - 2, lit(prefix_length)).cast("int"),
                ).alias("path_text")
            )
        )
        ranked = prefixes.withColumn("path_rank", rank).filter(col("path_rank") <= size)
        candidates, metrics = materialize_with_metrics(
            ranked, unfinished=count_if(col("length") - 2 > prefix_length)
        )
        if not metrics["unfinished"]:
            return candidates.select(
                "campaign_id", "path_rank", "path_text", "converters"
            )
        prefix_length *= _HEAD_GROWTH


def _build_path_segments(facts: DataFrame) -> DataFrame:
    """Split each user's space-padded path on ``PATH_SEPARATOR``, returning each ``piece`` and its ``start`` offset.

    Format names containing the separator are split too, so identical path strings always yield identical segments.
    """
    first_conversions = (
        filter_known_users(facts, "conversion")
        .groupBy(*VIEWER_KEY)
        .agg(F.min("event_time").alias("converted_at"))
    )
    order_by = ["event_time", "placement_type"]
    impressions = filter_known_users(facts, "impression").select(*VIEWER_KEY, *order_by)
    impressions = materialize(
        Lookup(first_conversions, VIEWER_KEY)
        .join(impressions)
        .filter("event_time <= converted_at")
    )
    hot_keys = HotKeys.find(impressions, VIEWER_KEY)
    format_changes = with_running_aggregates(
        impressions,
        VIEWER_KEY,
        order_by,
        inclusive=False,
        hot=hot_keys,
        previous=(F.max, struct(*order_by)),
    ).filter("previous.placement_type IS DISTINCT FROM placement_type")
    exploded_segments = posexplode(
        split(concat(lit(" "), "placement_type", lit(" ")), PATH_SEPARATOR)
    ).alias("number", "piece")
    segment_length = length("piece") + len(PATH_SEPARATOR)
    segments = with_running_aggregates(
        format_changes.select(*VIEWER_KEY, *order_by, exploded_segments),
        VIEWER_KEY,
        [*order_by, "number"],
        hot=hot_keys,
        end=(F.sum, segment_length),
    )
    return segments.select(
        *VIEWER_KEY, (col("end") - segment_length).alias("start"), "piece"
    )
