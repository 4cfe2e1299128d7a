"""Strict JSON parsing, type detection and numeric conversion."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from adtally.functions.numbers import is_finite

# Matches decimal or scientific notation. Spark's cast alone would also accept "NaN", "1d" and "0x1p3".
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Maps Spark type name prefixes to JSON types; any other type is a number.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def json_literal(value: Any, spark_type: str) -> Column:
    """Build a single constant expression from a list or dict, regardless of its size."""
    return from_json(lit(json.dumps(value)), spark_type)


def with_strict_json(
    df: DataFrame, input_col: str, output_col: str, spark_type: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, giving null unless it is exactly one JSON value of ``spark_type``.

    ``try_parse_json`` rejects unquoted NaN, single quotes and duplicate keys, but ignores trailing
    content after the first value. To detect it, the input is wrapped in an array with its own hash
    appended as a sentinel, which parses as the second element only if there is no trailing content.
    """
    sentinel = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), input_col, lit(","), sentinel.cast("string"), lit("]")
    )
    sentinel_matches = try_variant_get(output_col, "$[1]", "long") == sentinel
    return df.withColumn(output_col, try_parse_json(wrapped_json)).withColumn(
        output_col,
        when(sentinel_matches, try_variant_get(output_col, "$[0]", spark_type)),
    )


def object_type(keys: Iterable[str], value_type: str = "variant") -> str:
    """Build a struct type string for the given JSON object keys. Variant fields preserve their JSON types."""
    return "struct<{}>".format(",".join(f"{key}:{value_type}" for key in keys))


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null' (also if missing)."""
    type_by_prefix = json_literal(_JSON_TYPES, "map<string,string>")
    prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 3)
    return coalesce(try_element_at(type_by_prefix, prefix), lit("number"))


def is_string(value: Column) -> Column:
    """Check whether a variant is present and holds a JSON string. Never returns null."""
    return schema_of_variant(value).eqNullSafe("STRING")


def parse_number(text: Column) -> Column:
    """Parse a numeric or boolean string as a finite double, returning null for any other input."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN), when(is_finite(number), number)).when(
        text.isin("true", "false"), (text == "true").cast("double")
    )


def to_finite_number(text: Column, value: Column) -> Column:
    """Convert a JSON value, given as both text and variant, to a double, or null if it is not convertible.

    Accepts finite numbers and numeric strings. Booleans map to 1 and 0; quoted booleans return null.
    """
    is_quoted_boolean = text.isin("true", "false") & is_string(value)
    return when(text.isNotNull() & ~is_quoted_boolean, parse_number(text))
