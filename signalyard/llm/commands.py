"""Command-line corpus jobs that read Parquet tables and write their results to new directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalyard.llm import spans
from signalyard.llm.capture_index import build_capture_index
from signalyard.llm.conversations import (
    audit_repairs,
    explode_edits,
    repair_conversations,
)
from signalyard.llm.decontamination import drop_contaminated
from signalyard.llm.divergence import DivergenceSettings, audit_sources
from signalyard.llm.line_quality import clean_documents
from signalyard.llm.minhash import SimilaritySettings, drop_similar_documents
from signalyard.llm.mixing import Mixture, fixed_weights, mix_documents
from signalyard.llm.personal_data import find_personal_data
from signalyard.llm.secret_scan import find_secrets
from signalyard.llm.simhash import drop_near_duplicates
from signalyard.llm.token_store import TokenizerConfig, write_tokens
from signalyard.llm.toxicity import score_toxicity
from signalyard.llm.url_filter import BLOCKLIST, GlobRule, classify_urls
from signalyard.llm.warc import read_captures, write_archives
from signalyard.scratch import materialize


def clean(spark: SparkSession, docs: str, output: str, host: str = "source") -> None:
    """Remove per-host boilerplate lines and drop short, repetitive or heavily stripped documents."""
    clean_documents(spark.read.parquet(docs), host=host).write.parquet(output)


def toxicity(spark: SparkSession, docs: str, labels: str, output: str) -> None:
    """Score each document's toxicity from its nearest labelled examples and list those examples."""
    score_toxicity(spark.read.parquet(docs), spark.read.parquet(labels)).write.parquet(
        output
    )


def tokenize(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    by_word: bool = False,
) -> None:
    """Write the token ids of all documents to indexed ORC files, ordered by document id."""
    write_tokens(
        spark.read.parquet(docs), output, TokenizerConfig(tokenizer, end_id, by_word)
    )


def filter_urls(
    spark: SparkSession,
    pages: str,
    output: str,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
) -> None:
    """Classify each page's URL using the blocklist and custom glob patterns over host/path?query."""
    custom_rules = [GlobRule("allow", glob) for glob in allow] + [
        GlobRule("block", glob) for glob in block
    ]
    classify_urls(
        spark.read.parquet(pages), globs=[*custom_rules, *BLOCKLIST]
    ).write.parquet(output)


def deduplicate(
    spark: SparkSession, docs: str, output: str, max_distance: int = 2
) -> None:
    """Keep one document from each group of SimHash near-duplicates."""
    drop_near_duplicates(
        spark.read.parquet(docs), max_distance=max_distance
    ).write.parquet(output)


def archive(
    spark: SparkSession, pages: str, output: str, time_column: str | None = None
) -> None:
    """Write pages to WARC archives, with a capture index sorted by URL and time."""
    write_archives(
        spark.read.parquet(pages), output, col(time_column) if time_column else None
    )
    index = build_capture_index(read_captures(spark, output))
    index.sortWithinPartitions("position").write.parquet(f"{output}/index")


def mix(
    spark: SparkSession,
    docs: str,
    weight: Sequence[str],
    output: str,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> None:
    """Downsample or upsample documents to match source weights, each given as --weight=source=number."""
    weights = {
        source: float(value)
        for source, value in (spec.rsplit("=", 1) for spec in weight)
    }
    mixture = Mixture(fixed_weights(weights), budget, max_epochs, seed)
    mix_documents(spark.read.parquet(docs), mixture).write.parquet(output)


def redact_personal_data(spark: SparkSession, docs: str, output: str) -> None:
    """Redact PII by replacing personal addresses, numbers and accounts with type labels."""
    spans.redact_documents(spark.read.parquet(docs), find_personal_data).write.parquet(
        output
    )


def redact_secrets(
    spark: SparkSession, docs: str, output: str, credentials: str | None = None
) -> None:
    """Replace secrets with type labels, optionally learning more formats from a (format, value) table."""
    credentials_df = spark.read.parquet(credentials) if credentials else None

    def detect_secrets(texts: DataFrame) -> DataFrame:
        return find_secrets(texts, credentials_df)

    spans.redact_documents(spark.read.parquet(docs), detect_secrets).write.parquet(
        output
    )


def decontaminate(spark: SparkSession, docs: str, benchmark: str, output: str) -> None:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


def deduplicate_by_overlap(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Deduplicate by Jaccard similarity of word shingles, keeping the first document in each group."""
    settings = SimilaritySettings(shingle_words, percent)
    drop_similar_documents(spark.read.parquet(docs), settings).write.parquet(output)


def compare_sources(
    spark: SparkSession,
    docs: str,
    output: str,
    min_documents: int = 10,
    top_terms: int = 10,
) -> None:
    """Report the divergence between sources per language, and each source's most distinctive terms."""
    settings = DivergenceSettings(min_documents, top_terms=top_terms)
    audit_sources(spark.read.parquet(docs), settings).write.parquet(output)


def repair_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Repair conversations so that roles alternate, and write the edited turns and an audit report."""
    blocks = materialize(repair_conversations(spark.read.parquet(turns)))
    explode_edits(blocks).write.parquet(f"{output}/turns")
    audit_repairs(blocks).write.parquet(f"{output}/audit")


COMMANDS = (
    filter_urls,
    archive,
    clean,
    deduplicate,
    deduplicate_by_overlap,
    toxicity,
    redact_personal_data,
    redact_secrets,
    decontaminate,
    compare_sources,
    repair_chats,
    mix,
    tokenize,
)
