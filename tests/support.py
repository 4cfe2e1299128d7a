"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from adtally import schemas

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def create_arrow_table(rows: Iterable[dict[str, Any]], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list[Any]:
    """Collect one column as a list, preserving row order."""
    return df.toArrow()[column_name].to_pylist()


def collect_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only the given columns."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    rows = zip(*(values.to_pylist() for values in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable[Any],
    data_type: DataType,
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_df(
        spark, [{"value": value} for value in values], schemas.struct(value=data_type)
    )
    return collect_column(df.select(function(col("value")).alias("result")), "result")


def make_fact_row(
    event_type: str = "impression", seconds: float = 0, **overrides: Any
) -> dict[str, Any]:
    """Build a fact row for campaign 'c' and user 'u', with its event time offset from ``NOON`` by ``seconds``."""
    event_time = NOON + timedelta(seconds=seconds)
    return {
        **dict.fromkeys(["event_id", *schemas.OPTIONAL_TEXT_FIELDS], ""),
        **dict.fromkeys([*schemas.AMOUNTS, "revenue_usd"], 0.0),
        **{
            flag: int(flag_event_type == event_type)
            for flag_event_type, flag in schemas.FLAG_BY_TYPE.items()
        },
        "event_type": event_type,
        "event_time": event_time,
        "event_date": event_time.date(),
        "campaign_id": "c",
        "user_id": "u",
    } | overrides


def event(event_type: str = "impression", **fields: Any) -> dict[str, Any]:
    """Build a JSON event payload for campaign 'c'."""
    return {"event_type": event_type, "campaign_id": "c"} | fields


def as_json(value: Any) -> str | None:
    """Serialize dicts and lists to JSON; return strings and None unchanged."""
    return json.dumps(value) if isinstance(value, dict | list) else value


def make_record_rows(
    payloads: Iterable[Any], first_offset: int = 0, partition: int = 0
) -> list[dict[str, Any]]:
    """Build record rows for the default topic, appended at ``NOON``."""
    common_fields = {
        "topic": schemas.DEFAULT_TOPIC,
        "partition_id": partition,
        "appended_at": NOON,
    }
    return [
        common_fields | {"record_offset": offset, "payload": as_json(payload)}
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_request_rows(
    bodies: Iterable[Any], start_index: int = 0
) -> list[dict[str, Any]]:
    """Build request rows with sequential IDs ('r0', 'r1', ...), received at ``NOON``."""
    return [
        {"request_id": f"r{index}", "received_at": NOON, "request_body": as_json(body)}
        for index, body in enumerate(bodies, start_index)
    ]


def facts(spark: SparkSession, rows: Iterable[dict[str, Any]]) -> DataFrame:
    return create_df(spark, rows, schemas.FACTS)


def records(
    spark: SparkSession, payloads: Iterable[Any], first_offset: int = 0
) -> DataFrame:
    return create_df(
        spark, make_record_rows(payloads, first_offset), schemas.TOPIC_RECORDS
    )


def create_requests_df(
    spark: SparkSession, bodies: Iterable[Any], start_index: int = 0
) -> DataFrame:
    return create_df(
        spark, make_request_rows(bodies, start_index), schemas.INGEST_REQUESTS
    )


def typed_events(spark: SparkSession, rows: Iterable[dict[str, Any]]) -> DataFrame:
    return create_df(
        spark, [{"received_at": NOON} | row for row in rows], schemas.TYPED_EVENTS
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error from summation order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
