"""The topic's wire format: one JSON object per event, keyed by campaign."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    to_json,
    when,
)

from adtally.functions.json_values import (
    to_finite_number,
    is_string,
    object_type,
    with_strict_json,
)
from adtally.functions.times import utc_text
from adtally.operators.facts import validate_events
from adtally.operators.projection import block_filter_pushdown
from adtally.schemas import AMOUNTS, OPTIONAL_TEXT_FIELDS, TEXT, WIRE_FIELDS, struct

_FIELDS_AS_TEXT = struct(**dict.fromkeys(WIRE_FIELDS, TEXT))
# Fields whose interpretation depends on their JSON type as well as their text.
_TYPE_SENSITIVE = object_type(["timestamp", "campaign_id", *AMOUNTS])


def encode(events_df: DataFrame) -> DataFrame:
    """Add ``record_key``, ``payload`` and ``appended_at`` to typed events, ready for publishing.

    The payload has all fifteen fields, with explicit nulls. A missing timestamp defaults to ``received_at``.
    """
    timestamp = coalesce("time_text", utc_text("received_at")).alias("timestamp")
    fields = F.struct(
        *(timestamp if name == "timestamp" else name for name in WIRE_FIELDS)
    )
    return events_df.withColumns(
        {
            "record_key": col("campaign_id"),
            "payload": to_json(fields, {"ignoreNullFields": "false"}),
            "appended_at": col("received_at"),
        }
    )


def decode(records_df: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the payload fields as typed columns, without validation or defaults.

    Non-string values in text fields are returned as JSON text. Invalid amounts become null.
    """
    return block_filter_pushdown(
        _parse_payloads(records_df).withColumns(_typed_fields()).drop("_json", "_text")
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add typed event columns and a rejection ``reason`` to topic records. Malformed payloads never raise an error."""
    events_df = (
        _parse_payloads(records_df)
        .withColumns(_fields_to_validate())
        .drop("_json", "_text")
    )
    reason = when(col("well_formed"), col("reason")).otherwise("malformed_json")
    return validate_events(events_df).withColumn("reason", reason).drop("well_formed")


def with_json_fields(records_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a map of all top-level keys to variants, or null if the payload is not a JSON object."""
    return with_strict_json(records_df, "payload", output_col, "map<string,variant>")


def _parse_payloads(records_df: DataFrame) -> DataFrame:
    # Variant parsing is strict and retains each value's JSON type, but ``from_json`` extracts
    # all fields faster and preserves the original key order of nested values.
    well_formed = isnotnull("_json")
    return with_strict_json(
        records_df, "payload", "_json", _TYPE_SENSITIVE
    ).withColumns(
        {
            "well_formed": well_formed,
            "_text": when(well_formed, from_json("payload", _FIELDS_AS_TEXT)),
        }
    )


def _field_text(field: str) -> Column:
    return col(f"_text.{field}")


def _field_variant(field: str) -> Column:
    return col(f"_json.{field}")


def _field_if_string(field: str) -> Column:
    return when(is_string(_field_variant(field)), _field_text(field))


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        **{
            name: _field_text(name)
            for name in ("event_id", "event_type", "campaign_id", *OPTIONAL_TEXT_FIELDS)
        },
        **{
            name: to_finite_number(_field_text(name), _field_variant(name))
            for name in AMOUNTS
        },
        "time_text": _field_if_string("timestamp"),
    }


@cache
def _fields_to_validate() -> dict[str, Column]:
    """Return the typed fields for validation, with NaN marking amounts that are present but not valid numbers."""
    fields = _typed_fields()
    invalid_amount = lit(float("nan"))
    return fields | {
        **{
            name: when(_field_text(name) != "", coalesce(fields[name], invalid_amount))
            for name in AMOUNTS
        },
        "campaign_id": _field_if_string("campaign_id"),
        "received_at": col("appended_at"),
    }
