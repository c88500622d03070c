"""Pipeline that turns raw documents into token IDs for a training mixture.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All
stages but the last preserve the columns of ``docs``, regardless of their names. Each operator defines
how it handles null, empty and long texts, ties and duplicate rows. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from signalyard.llm.corpus import read_corpus_table
from signalyard.llm.decontamination import drop_contaminated
from signalyard.llm.line_quality import clean_documents
from signalyard.llm.mixing import mix_documents
from signalyard.llm.queries import (
    MAX_BIT_DISTANCE,
    MIXTURE,
    SHINGLE_WORDS,
    store_and_checksum,
)
from signalyard.llm.simhash import drop_near_duplicates
from signalyard.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive and heavily stripped documents."""
    return clean_documents(docs).withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, preserving document IDs."""
    return mix_documents(docs, MIXTURE)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, and return their locations and checksums."""
    return store_and_checksum(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing intermediate results.

    The token store is written to the new directory ``output`` if given. Otherwise it is temporary
    and lasts for the lifetime of the application.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output)
