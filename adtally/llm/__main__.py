"""Run a corpus operator on a directory of tables: ``python -m adtally.llm <name> --input ... --output ...``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.llm import queries
from adtally.llm.arc import convert_archives
from adtally.llm.archive_files import read_archive_files
from adtally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    functions = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    parser = argparse.ArgumentParser(
        "python -m adtally.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for function in (
        *(query for name, query in functions if not name.startswith("_")),
        convert_archives,
    ):
        subparser = subparsers.add_parser(
            function.__name__, help=function.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of tables, or of ARC files"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(function=function)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.function is convert_archives:
        print(
            json.dumps(
                convert_archives(read_archive_files(spark, args.input), args.output)
            )
        )
    else:
        args.function(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
