"""Command-line interface generated from the signatures of the commands and predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from adtally.commands import COMMANDS
from adtally.plans import index
from adtally.schemas import DEFAULT_TOPIC
from adtally.session import build_session
from adtally.sources.commits import Load
from adtally.sources.kafka import KafkaTopic
from adtally.sources.topic import (
    DEFAULT_PARTITIONS,
    FolderTopic,
    RecordFiles,
    Source,
    Topic,
)
from adtally.sources.warehouse import ExistingWarehouse, Warehouse

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Warehouse: str,
    ExistingWarehouse: str,
}
_HELP = {
    Load: "a name for this load; running it again under the same name adds nothing",
    Warehouse: "the folder of the stored tables, created if absent",
    ExistingWarehouse: "the folder of the stored tables",
    date: "YYYY-MM-DD",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result as JSON, or as JSON Lines for a DataFrame."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    spark = spark or build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    parameters = inspect.signature(options.function).parameters.values()
    result = options.function(
        *(_resolve_argument(parameter, options, spark) for parameter in parameters)
    )

    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        json_options = {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }
        lines = result.select(to_json(struct("*"), json_options)).take(
            options.max_rows + 1
        )
        if len(lines) > options.max_rows:
            raise SystemExit(
                f"the result has over {options.max_rows} rows: write it with --output, or raise --max-rows"
            )
        for (line,) in lines:
            print(line)
    elif result is not None:
        print(json.dumps(result._asdict() if isinstance(result, tuple) else result))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adtally", description="Ingest, store and analyse advertising events."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _add_command(subparsers, command.__name__.replace("_", "-"), command)
    query_subparsers = subparsers.add_parser(
        "query", help="Run a ready-made query."
    ).add_subparsers(required=True, metavar="name")
    for name, query in index.queries().items():
        _add_command(query_subparsers, name, query)
    return parser


def _add_command(subparsers: Any, name: str, function: Callable[..., Any]) -> None:
    parser = subparsers.add_parser(
        name, help=function.__doc__.splitlines()[0], description=function.__doc__
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in signature.parameters.values():
        if parameter.annotation in (Topic, Source):
            _add_topic_options(parser, read_only=parameter.annotation is Source)
        elif parameter.annotation is not SparkSession:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        parser.add_argument(
            "--max-rows",
            type=int,
            default=10_000,
            help="refuse to print a longer result than this",
        )


def _add_topic_options(parser: argparse.ArgumentParser, read_only: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic-dir", help="the folder that holds the topics")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="the topic's number of partitions",
    )
    parser.set_defaults(records=None, ledger_dir=None)
    if read_only:
        source_group.add_argument(
            "--records", help="a Parquet file or folder of topic records"
        )
    else:
        parser.add_argument(
            "--ledger-dir",
            help="with --kafka, the folder that notes which loads have been sent",
        )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if get_origin(param_type) in (Union, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        kwargs = {"required": True, "help": _HELP.get(param_type)}
    else:
        help_suffix = "" if parameter.default is None else " (default: %(default)s)"
        kwargs = {
            "default": parameter.default,
            "help": _HELP.get(param_type, "") + help_suffix,
        }
    if get_origin(param_type) is Literal:
        return kwargs | {"choices": get_args(param_type)}
    if get_origin(param_type) is list:
        return kwargs | {"nargs": "+"}
    return kwargs | {"type": _PARSERS.get(param_type, param_type)}


def _resolve_argument(
    parameter: inspect.Parameter, options: argparse.Namespace, spark: SparkSession
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation in (Warehouse, ExistingWarehouse):
        return parameter.annotation(spark, options.warehouse)
    if parameter.annotation in (Topic, Source):
        return _build_topic_source(options, spark)
    return getattr(options, parameter.name)


def _build_topic_source(options: argparse.Namespace, spark: SparkSession) -> Source:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic, options.partitions, options.ledger_dir
        )
    if options.topic_dir:
        return FolderTopic(spark, options.topic_dir, options.topic, options.partitions)
    return RecordFiles(spark, options.records, options.topic)
