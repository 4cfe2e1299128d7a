"""Sweep-line helpers for counting events in time windows without a range join.

A window becomes two rows, with ``sign`` +1 at its start and -1 at its end. A point event becomes
one row with sign 0. In ``SWEEP_ORDER``, the running sum of signs at a point event is the number
of windows that contain it, with both bounds inclusive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from adtally.functions.times import to_micros

# Groups one user's events for one campaign. The user comes first because sorting is fastest with a selective leading key.
VIEWER_KEY = ("user_id", "campaign_id")

SWEEP_ORDER = ("at", "phase")


def event_time_micros() -> Column:
    """Return the event time in epoch microseconds."""
    return unix_micros("event_time")


def to_window_boundaries(
    events_df: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Explode each event into start and end rows for the window around it."""
    offset_micros = when(col("sign") > 0, -to_micros(before)).otherwise(
        to_micros(after)
    )
    return events_df.withColumn("sign", explode(lit([1, -1]))).withColumns(
        {"at": event_time_micros() + offset_micros, "phase": -col("sign")}
    )


def to_point_events(events_df: DataFrame) -> DataFrame:
    """Convert events to points that sort after window starts and before window ends with the same timestamp."""
    return events_df.withColumns(
        {"sign": lit(0), "at": event_time_micros(), "phase": lit(0)}
    )
