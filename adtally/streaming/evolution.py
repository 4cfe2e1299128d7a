"""Ingest a topic with schema evolution, adding fact table columns as producers add and change fields.

Adding a column is the only compatible change, so columns are never dropped or retyped. A new top-level key with a
valid name gets one column for each scalar type it is sent with. Whether a value maps to a column therefore depends
only on that value, and the resulting schema is independent of batch boundaries. A value that cannot be mapped is
stored in ``unmapped_fields`` as JSON text, with the reason, so no producer data is lost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StructField

from adtally.functions.json_values import json_literal, json_type
from adtally.jobs.landing import land_validated, drop_accepted_payloads
from adtally.operators.facts import filter_accepted
from adtally.operators.rollup import collapse
from adtally.operators.wire import validate_records, with_json_fields
from adtally.schemas import (
    AMOUNTS,
    BOOLEAN,
    DOUBLE,
    FACTS,
    INT,
    LONG,
    TEXT,
    WIRE_FIELDS,
    struct,
)
from adtally.session import cached
from adtally.sources.commits import Load
from adtally.sources.warehouse import Warehouse
from adtally.streaming.job import StreamJob

EVOLVING_FACTS = struct(
    FACTS,
    schema_version=INT,
    unmapped_fields=MapType(TEXT, struct(value=TEXT, reason=TEXT)),
)

# Column name prefix and Spark type for each scalar JSON type.
COLUMN_SPEC_BY_JSON_TYPE = {
    "string": ("ext_", TEXT),
    "integer": ("int_", LONG),
    "number": ("num_", DOUBLE),
    "boolean": ("bool_", BOOLEAN),
}

_VALID_NAME_PATTERN = r"\A[a-z][a-z0-9_]{0,62}\z"
# Matches Spark decimal types with more digits than a double is guaranteed to preserve.
_LONG_DECIMAL_PATTERN = r"\ADECIMAL\((1[6-9]|[23]\d)"


class EvolvingLanding:
    """A warehouse whose fact table evolves with the topic's schema, and the job that populates it.

    ``max_columns`` guards against a producer that uses data as keys. Once it is reached, the earliest keys keep their
    columns and later ones are left unmapped with the reason "table_full". There is no limit by default.
    """

    def __init__(self, spark: SparkSession, path: str, max_columns: int | None = None):
        self.warehouse = Warehouse(spark, path, EVOLVING_FACTS)
        self.max_columns = max_columns

    def job(self, records: DataFrame, checkpoint_dir: str) -> StreamJob:
        with_extras = with_json_fields(records, "extras").withColumn(
            "extras", _detect_schema_drift("extras")
        )
        tables = dict.fromkeys(self.warehouse.tables().values()) | {
            self.warehouse.rollup: collapse
        }
        return StreamJob(
            drop_accepted_payloads(validate_records(with_extras)),
            self._land,
            checkpoint_dir,
            tables,
        )

    def read(self) -> DataFrame:
        return self.warehouse.facts.read()

    def added_columns(self) -> list[StructField]:
        """Return the columns added so far. Their metadata holds the ``key``, ``json_type`` and ``version``."""
        return self.warehouse.facts.schema.fields[len(EVOLVING_FACTS) :]

    def version(self) -> int:
        """Return the current schema version. Version 1 has only the fifteen wire fields."""
        return max(
            (column.metadata["version"] for column in self.added_columns()), default=1
        )

    def field_report(self) -> DataFrame:
        """Count the ``rows`` for each new or retyped key, by target column or by the reason it was left unmapped."""
        added = self.added_columns()
        mapped = (
            when(
                isnotnull(column.name), lit([column.metadata["key"], column.name, None])
            )
            for column in added
        )
        unmapped = transform(
            map_entries("unmapped_fields"),
            lambda entry: array(entry["key"], lit(None), entry["value"]["reason"]),
        )
        mappings_df = (
            self.read()
            .select(explode(concat(array(*mapped), unmapped)).alias("place"))
            .dropna()
        )
        group_cols = (
            col("place")[i].alias(name)
            for i, name in enumerate(["field_name", "column_name", "refusal"])
        )
        column_metadata = json_literal(
            {column.name: column.metadata for column in added},
            "map<string,struct<json_type:string,version:int>>",
        )
        return (
            mappings_df.groupBy(*group_cols)
            .agg(count("*").alias("rows"))
            .withColumn("origin", try_element_at(column_metadata, "column_name"))
            .select("field_name", "column_name", "origin.*", "refusal", "rows")
        )

    def _land(self, df: DataFrame, load: Load) -> int:
        with cached(df):
            if new_columns := self._additions(filter_accepted(df)):
                self.warehouse.facts.widen(new_columns)
            return land_validated(
                df.withColumns(self._extra_columns()).drop("extras"),
                self.warehouse,
                load,
            ).written

    def _additions(self, events: DataFrame) -> list[StructField]:
        existing_names = [column.name for column in self.added_columns()]
        version = self.version() + 1
        candidates = (
            events.select(
                F.struct("appended_at", "partition_id", "record_offset").alias(
                    "arrival"
                ),
                inline("extras"),
            )
            .filter(isnull("reason") & ~col("column").isin(existing_names))
            .groupBy("column", "key", "kind")
            .agg(F.min("arrival").alias("arrival"))
        )
        if self.max_columns is not None:
            candidates = candidates.orderBy("arrival", "column").limit(
                max(0, self.max_columns - len(existing_names))
            )
        return [
            StructField(
                name,
                COLUMN_SPEC_BY_JSON_TYPE[kind][1],
                metadata={"key": key, "json_type": kind, "version": version},
            )
            for name, key, kind, _ in candidates.collect()
        ]

    def _extra_columns(self) -> dict[str, Column]:
        def extract_value(column: StructField) -> Column:
            matches = F.filter("extras", lambda extra: extra["column"] == column.name)
            return get(matches, 0)["value"].try_cast(column.dataType)

        def to_unmapped_entry(extra: Column) -> Column:
            reason = coalesce(extra["reason"], lit("table_full")).alias("reason")
            return F.struct(
                extra["key"], F.struct(to_json(extra["value"]).alias("value"), reason)
            )

        columns = {
            column.name: extract_value(column) for column in self.added_columns()
        }
        unmapped_extras = F.filter(
            "extras",
            lambda extra: ~extra["column"].isin(list(columns)).eqNullSafe(True),
        )
        unmapped_fields = map_from_entries(
            transform(unmapped_extras, to_unmapped_entry)
        )
        return columns | {
            "unmapped_fields": unmapped_fields,
            "schema_version": lit(self.version()),
        }


def _detect_schema_drift(fields_col: str) -> Column:
    """Return the fields that do not fit the wire schema, each with its ``column`` or the ``reason`` it has none."""

    def is_unexpected(key: Column, value: Column) -> Column:
        expected_type = (
            when(key.isin(*AMOUNTS), "number")
            .when(key.isin(*WIRE_FIELDS), "string")
            .otherwise("null")
        )
        return ~json_type(value).isin(expected_type, "null")

    def classify_field(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        spark_type = schema_of_variant(value)
        kind = when(spark_type == "BIGINT", "integer").otherwise(json_type(value))
        is_lossy = spark_type.rlike(_LONG_DECIMAL_PATTERN) & (
            to_json(value) != value.try_cast("double").cast("string")
        )
        reason = (
            when(key.isin(*WIRE_FIELDS), "retyped_known_field")
            .when(~key.rlike(_VALID_NAME_PATTERN), "unusable_name")
            .when(~kind.isin(*COLUMN_SPEC_BY_JSON_TYPE), "nested_value")
            .when(is_lossy, "inexact_number")
        )
        prefixes = json_literal(
            {kind: prefix for kind, (prefix, _) in COLUMN_SPEC_BY_JSON_TYPE.items()},
            "map<string,string>",
        )
        column = when(reason.isNull(), concat(try_element_at(prefixes, kind), key))
        struct_fields = {
            "key": key,
            "value": value,
            "kind": kind,
            "reason": reason,
            "column": column,
        }
        return F.struct(*(expr.alias(name) for name, expr in struct_fields.items()))

    return transform(map_entries(map_filter(fields_col, is_unexpected)), classify_field)
