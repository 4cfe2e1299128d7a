"""Last-touch and linear conversion attribution.

Joining conversions to touchpoints would be quadratic in a user's event count. Instead, both are
combined into one timeline per campaign and user and processed with running aggregates in time order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log2, rint, struct, when

from adtally.functions.times import to_micros
from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.skew import HotKeys, Lookup
from adtally.operators.timeline import (
    SWEEP_ORDER,
    VIEWER_KEY,
    event_time_micros,
    to_point_events,
    to_window_boundaries,
)
from adtally.session import materialize

CLICK_WINDOW = timedelta(hours=168)
VIEW_WINDOW = timedelta(hours=24)

# Credit is added to and later subtracted from a running sum, so use decimals to avoid floating-point residue.
_CREDIT_TYPE = "decimal(38,18)"
# Decimals have a much smaller range than doubles, so values are summed separately in magnitude bands of this many bits.
_BAND_BITS, _LEAST_BAND = 30, -34


def attribute_last_touch(
    facts: DataFrame,
    click_window: timedelta = CLICK_WINDOW,
    view_window: timedelta = VIEW_WINDOW,
) -> DataFrame:
    """Attribute each conversion to the user's last click on the campaign, falling back to their last impression.

    Clicks and impressions qualify only within their respective lookback windows.
    """
    event_type = col("event_type")
    is_conversion = event_type == "conversion"
    timeline = _get_converter_journeys(facts, "event_id", "event_type", "creative_id")
    # The minimum of this struct is the latest touchpoint, with ties broken by ascending publisher and creative.
    touch = struct(
        (-event_time_micros()).alias("recency"),
        "publisher_domain",
        "creative_id",
        "event_type",
    )
    with_last_touches = with_running_aggregates(
        timeline,
        VIEWER_KEY,
        ["event_time", "is_conversion"],
        click=(F.min, when(event_type == "click", touch)),
        view=(F.min, when(event_type == "impression", touch)),
    )
    anonymous_conversions = facts.filter(is_conversion & (col("user_id") == ""))

    def get_touch_in_window(name: str, window: timedelta) -> Column:
        return when(
            event_time_micros() + col(f"{name}.recency") <= to_micros(window), col(name)
        )

    attributed_touch = coalesce(
        get_touch_in_window("click", click_window),
        get_touch_in_window("view", view_window),
    )
    return (
        with_last_touches.filter(is_conversion)
        .unionByName(anonymous_conversions, allowMissingColumns=True)
        .select(
            "event_id",
            "campaign_id",
            "event_time",
            "conversion_value_usd",
            coalesce(attributed_touch["event_type"], lit("none")).alias("touch_type"),
            attributed_touch["publisher_domain"].alias("touch_publisher"),
            attributed_touch["creative_id"].alias("touch_creative"),
            ((event_time_micros() + attributed_touch["recency"]) / 1e6).alias(
                "lag_seconds"
            ),
        )
    )


def attribute_linear(facts: DataFrame, window: timedelta = CLICK_WINDOW) -> DataFrame:
    """Split each conversion evenly across the impressions and clicks in its window; sum by campaign and publisher."""
    events = _get_converter_journeys(facts)
    hot_keys = HotKeys.find(events, VIEWER_KEY)
    touches = events.filter("is_conversion = 0")
    conversions = events.filter("is_conversion = 1")
    sign = col("sign")
    value_usd = col("conversion_value_usd")
    magnitude = rint(log2(F.abs(value_usd)) / _BAND_BITS).try_cast("int")
    band = greatest(coalesce(magnitude, lit(0)), lit(_LEAST_BAND))
    bands = {
        f"value_{i}": band_id
        for i, (band_id,) in enumerate(conversions.select(band).distinct().collect())
    }

    def get_band_share(band_id: int) -> Column:
        return when(
            band == band_id,
            sign * (value_usd / 2.0 ** (_BAND_BITS * band_id)) / col("touches"),
        ).otherwise(0.0)

    # First pass: count the touchpoints in each conversion's window, which determines the credit per touchpoint.
    touch_counts = with_running_aggregates(
        to_window_boundaries(touches, after=window).unionByName(
            to_point_events(conversions)
        ),
        VIEWER_KEY,
        SWEEP_ORDER,
        hot=hot_keys,
        touches=(F.sum, sign),
    ).filter("sign = 0 AND touches > 0")

    # Second pass: for each touchpoint, sum the credit from all conversions whose windows contain it.
    credited_touches = with_running_aggregates(
        to_window_boundaries(touch_counts, before=window).unionByName(
            to_point_events(touches), allowMissingColumns=True
        ),
        VIEWER_KEY,
        SWEEP_ORDER,
        hot=hot_keys,
        credit=(F.sum, (sign / col("touches")).cast(_CREDIT_TYPE)),
        opened=(F.sum, (sign > 0).cast("long")),
        closed=(F.sum, (sign < 0).cast("long")),
        **{
            name: (F.sum, get_band_share(band_id).try_cast(_CREDIT_TYPE))
            for name, band_id in bands.items()
        },
    ).filter("sign = 0 AND opened > closed")

    # Windows close in the order they opened, so a touchpoint covers the conversions numbered from ``closed``
    # to ``opened``. To avoid double-counting assists, exclude those covered by the publisher's previous touchpoint.
    publisher_key = [*VIEWER_KEY, "publisher_domain"]
    assist_ranges = with_running_aggregates(
        credited_touches,
        publisher_key,
        ["at"],
        inclusive=False,
        hot=hot_keys,
        reached=(F.max, col("opened")),
    )
    band_totals = (
        F.sum(col(name).cast("double")) * 2.0 ** (_BAND_BITS * band_id)
        for name, band_id in bands.items()
    )
    return assist_ranges.groupBy("campaign_id", "publisher_domain").agg(
        F.sum(col("opened") - greatest("closed", "reached")).alias(
            "assisted_conversions"
        ),
        F.sum(col("credit").cast("double")).alias("credited_conversions"),
        sum(band_totals, lit(0.0)).alias("credited_value_usd"),
    )


def _get_converter_journeys(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return touchpoints and conversions for the few users who converted on a campaign, to avoid sorting the rest."""
    converters = Lookup(
        filter_known_users(facts, "conversion").select(*VIEWER_KEY).distinct(),
        VIEWER_KEY,
    )
    events = filter_known_users(facts, "impression", "click", "conversion").select(
        *VIEWER_KEY,
        "event_time",
        "publisher_domain",
        "conversion_value_usd",
        "is_conversion",
        *extra_columns,
    )
    return materialize(converters.join(events, "left_semi"))
