"""Repairs for common formatting errors in producer payloads."""

from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_contains_key,
    regexp_replace,
    struct,
    to_json,
    transform_keys,
    transform_values,
    translate,
    trim,
    try_element_at,
    when,
)

from adtally.functions.json_values import is_string
from adtally.operators.wire import decode, with_json_fields
from adtally.schemas import AMOUNTS, OPTIONAL_TEXT_FIELDS, WIRE_FIELDS

# Takes a payload's top-level fields as a map of keys to variants and returns the repaired map.
Repair = Callable[[Column], Column]


def make_string_repair(
    keys: Sequence[str], transform: Callable[[Column], Column]
) -> Repair:
    """Build a repair that applies ``transform`` to the string values of the given keys."""

    def repair_value(key: Column, value: Column) -> Column:
        return when(
            key.isin(*keys) & is_string(value),
            transform(value.cast("string")).cast("variant"),
        ).otherwise(value)

    return lambda fields: transform_values(fields, repair_value)


def make_key_repair(old_key: str, new_key: str) -> Repair:
    """Build a repair that renames a misspelled ``old_key`` to ``new_key``, unless ``new_key`` already exists."""

    def rename_key(fields: Column) -> Column:
        return transform_keys(
            fields, lambda key, _: when(key == old_key, new_key).otherwise(key)
        )

    return lambda fields: when(map_contains_key(fields, new_key), fields).otherwise(
        rename_key(fields)
    )


REPAIRS: dict[str, Repair] = {
    "outer-spaces": make_string_repair(["event_type", "timestamp"], trim),
    "type-case": make_string_repair(
        ["event_type"], lambda text: translate(text, ascii_uppercase, ascii_lowercase)
    ),
    "utc-suffix": make_string_repair(
        ["timestamp"], lambda text: regexp_replace(text, r" UTC\z", "Z")
    ),
    "campaign-key": make_key_repair("campaignId", "campaign_id"),
    "decimal-comma": make_string_repair(
        AMOUNTS,
        lambda text: regexp_replace(text, r"\A([0-9]+),([0-9]{1,2})\z", "$1.$2"),
    ),
}


def apply_repairs(records_df: DataFrame, repairs: Sequence[Repair]) -> DataFrame:
    """Apply the repairs in order and rebuild each ``payload`` from its wire fields, dropping malformed records."""

    def apply_repair(df: DataFrame, repair: Repair) -> DataFrame:
        return df.withColumn("mended", repair(col("mended")))

    def get_field_value(name: str) -> Column:
        original, repaired = (
            try_element_at(map_col, lit(name)) for map_col in ("sent", "mended")
        )
        if name not in ("event_id", *OPTIONAL_TEXT_FIELDS):
            return repaired
        # Variants sort nested keys, so keep the originally decoded text for fields that no repair changed.
        return when(
            to_json(original).eqNullSafe(to_json(repaired)), col(name).cast("variant")
        ).otherwise(repaired)

    parsed_df = with_json_fields(
        decode(records_df).filter("well_formed"), "sent"
    ).withColumn("mended", col("sent"))
    payload = to_json(
        struct(*(get_field_value(name).alias(name) for name in WIRE_FIELDS))
    )
    return (
        reduce(apply_repair, repairs, parsed_df)
        .withColumn("payload", payload)
        .select(*records_df.columns)
    )
