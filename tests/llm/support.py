"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from adtally.llm.tokens import DEFAULT_TOKENIZER
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "a",
    "Ünï cödé İ ǅ 😀 漢字 é  x\x00y",
    "x" * 70_000,
    "so long " * 60_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "rank",
    "score",
    "label",
    "weight",
    "fingerprint",
    "spans",
    "length",
    "count",
    "start",
    "a.b",
]


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    ).coalesce(2)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. IDs default to 0, 1, 2, etc."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return table(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def prose(
    seed: int, words: int = 80, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
