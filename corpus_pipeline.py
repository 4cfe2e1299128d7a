"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. Every stage except the last preserves its input columns. See each operator's docstring
for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import credentials, decontamination, language, packing, simhash
from adtally.llm.corpus import held_out, read_table
from adtally.sources.location import create_scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the documents' language labels, then drop documents with no letters or no recognized language."""
    return language.filter_identified_languages(
        docs, language.LanguageModel.fit(docs.filter(~held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each cluster connected by SimHash Hamming distances of at most 3."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return credentials.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet to a new subdirectory named after it, which the next stage reads. Output goes under
    ``output_dir``, which defaults to a scratch directory kept for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
