"""Match conversions to preceding clicks, regardless of arrival order or lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, date_add, explode, unix_micros

from adtally.functions.times import to_micros, utc_date
from adtally.operators.facts import filter_known_users
from adtally.operators.skew import HotKeys, Lookup, grid_join
from adtally.schemas import DATE, DOUBLE, TEXT, TIMESTAMP, struct
from adtally.session import cached, materialize
from adtally.sources.commits import Load
from adtally.sources.table import Table, append_in_order
from adtally.streaming.job import StreamJob

ATTRIBUTION_WINDOW = timedelta(hours=24)

_VIEWER_SCHEMA = struct(campaign_id=TEXT, user_id=TEXT)
RESPONSES = struct(
    _VIEWER_SCHEMA,
    event_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    publisher_domain=TEXT,
    conversion_value_usd=DOUBLE,
    utc_day=DATE,
)
PAIRS = struct(
    _VIEWER_SCHEMA,
    click_id=TEXT,
    click_time=TIMESTAMP,
    publisher_domain=TEXT,
    conversion_id=TEXT,
    conversion_time=TIMESTAMP,
    conversion_value_usd=DOUBLE,
    click_day=DATE,
)

_JOIN_KEY = [*_VIEWER_SCHEMA.names, "click_day"]
# Maximum number of user IDs to push down as a scan filter, which lets the reader skip other users' pages.
_MAX_FILTER_USERS = 2_000


class ClickMatcher:
    """Maintains the ``pairs`` table and the history of clicks and conversions.

    A stream-stream join without a watermark would keep both sides in its state store indefinitely.
    Instead, they are stored in a table by day and user, and each batch does one lookup for its users on nearby days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.pairs = Table(spark, f"{path}/pairs", PAIRS, "click_day", ["campaign_id"])
        self._responses = Table(
            spark, f"{path}/responses", RESPONSES, "utc_day", ["user_id"]
        )

    def job(self, facts: DataFrame, checkpoint_dir: str) -> StreamJob:
        responses = filter_known_users(facts, "click", "conversion").withColumn(
            "utc_day", utc_date("event_time")
        )
        tables = dict.fromkeys([self.pairs, self._responses])
        return StreamJob(
            responses.select(*RESPONSES.names), self._match, checkpoint_dir, tables
        )

    def read(self) -> DataFrame:
        return self.pairs.read().drop("click_day")

    def _match(self, batch: DataFrame, load_id: Load) -> int:
        # Responses are written last, so a replayed batch is never joined to its own rows in the history.
        if self._responses.has(load_id):
            return 0
        with cached(batch):
            history = materialize(self._earlier(batch))
            combined = history.unionByName(batch)
            hot_keys = [
                HotKeys.find(prepare(combined), _JOIN_KEY)
                for prepare in (_prepare_clicks, _prepare_conversions)
            ]
            new_pairs = _join_clicks_to_conversions(
                batch, combined, hot_keys
            ).unionByName(_join_clicks_to_conversions(history, batch, hot_keys))
            return append_in_order(
                {self.pairs: new_pairs, self._responses: batch}, load_id
            )[self.pairs].added

    def _earlier(self, batch: DataFrame) -> DataFrame:
        """Return stored responses for the batch's (campaign, user) keys, within one day of their event dates."""
        lookup_keys = batch.select(
            *_VIEWER_SCHEMA.names,
            explode(_offset_dates("utc_day", -1, 0, 1)).alias("utc_day"),
        )
        lookup = Lookup(lookup_keys.distinct(), lookup_keys.columns, size=count("*"))
        history = self._responses.read(self._responses.pieces_beside(lookup.table))
        if lookup.measures["size"] <= 3 * _MAX_FILTER_USERS:
            users = lookup.table.select("user_id").distinct().collect()
            history = history.filter(col("user_id").isin([user for (user,) in users]))
        return lookup.join(history, "left_semi")


def _join_clicks_to_conversions(
    click_source: DataFrame, conversion_source: DataFrame, hot_keys: list[HotKeys]
) -> DataFrame:
    lag = unix_micros("conversion_time") - unix_micros("click_time")
    joined = grid_join(
        _prepare_clicks(click_source),
        _prepare_conversions(conversion_source),
        _JOIN_KEY,
        hot_keys,
    )
    return joined.filter(lag.between(0, to_micros(ATTRIBUTION_WINDOW)))


def _prepare_conversions(responses: DataFrame) -> DataFrame:
    """Explode each conversion into one row per candidate click day: the previous day and the same day."""
    return responses.filter("event_type = 'conversion'").select(
        *_VIEWER_SCHEMA.names,
        col("event_id").alias("conversion_id"),
        col("event_time").alias("conversion_time"),
        "conversion_value_usd",
        explode(_offset_dates("utc_day", -1, 0)).alias("click_day"),
    )


def _prepare_clicks(responses: DataFrame) -> DataFrame:
    return responses.filter("event_type = 'click'").select(
        *_VIEWER_SCHEMA.names,
        col("event_id").alias("click_id"),
        col("event_time").alias("click_time"),
        "publisher_domain",
        col("utc_day").alias("click_day"),
    )


def _offset_dates(date_col: str, *offsets: int) -> Column:
    return array(*(date_add(date_col, offset) for offset in offsets))
