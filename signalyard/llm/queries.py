"""Predefined corpus queries that take ``(spark, data_dir)``, and their settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, size, to_json

from signalyard.llm import personal_data, secret_scan, spans
from signalyard.llm.capture_index import build_capture_index
from signalyard.llm.corpus import read_corpus_table
from signalyard.llm.decontamination import flag_contaminated
from signalyard.llm.divergence import audit_sources
from signalyard.llm.line_quality import evaluate_quality
from signalyard.llm.minhash import SimilaritySettings, group_similar_documents
from signalyard.llm.mixing import Mixture, cycling_weights, plan_documents
from signalyard.llm.simhash import group_near_duplicates
from signalyard.llm.token_store import (
    TokenizerConfig,
    checksum_tokens,
    read_tokens,
    write_tokens,
)
from signalyard.llm.toxicity import score_toxicity
from signalyard.llm.url_filter import HostRule, classify_urls
from signalyard.llm.warc import read_captures, write_archives
from signalyard.scratch import scratch_path

SITE_RULES = (
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIXTURE = Mixture(cycling_weights([1, 2, 3]), budget=1.0, max_epochs=3)
HELD_OUT_FOLDS = 5
SIMILARITY = SimilaritySettings(shingle_words=4, percent=80)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the word-level BPE tokenizer config for ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TokenizerConfig(path, end_id=2, by_word=True)


def store_and_checksum(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to a new store, read them back and checksum each document.

    If ``output_dir`` is omitted, the store is temporary and lasts only as long as the application.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, output_dir, load_word_vocabulary())
    return checksum_tokens(read_tokens(docs.sparkSession, output_dir))


def summarise_secrets(
    docs: DataFrame, credentials: DataFrame | None = None
) -> DataFrame:
    """Return the counts, digest and list of secrets detected in each document."""
    detections = secret_scan.find_secrets(docs, credentials)
    return detections.select(
        "doc_id", *spans.summarise_spans(col("spans"), secret_scan.BASE_KINDS)
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.withColumn("n_removed_lines", size("removed_lines")).drop(
        "removed_lines"
    )


def nearest_example_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the ids from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def orc_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus token ids to ORC and return each document's position, length and checksum."""
    return store_and_checksum(read_corpus_table(spark, data_dir, "documents"))


def wildcard_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against the site rules and the blocklist."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and return each page's record metadata and capture index position."""
    archive_dir = scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    index = build_capture_index(read_captures(spark, archive_dir))
    return index.select(*record_columns, "url_key", "version", "position")


def water_filling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's target, and the word count it adds to the mixture."""
    plan = plan_documents(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def anchored_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, digest and list of PII spans detected in each document."""
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return detections.select(
        "doc_id", *spans.summarise_spans(col("spans"), personal_data.BASE_KINDS)
    )


def learned_format_secrets(
    spark: SparkSession, data_dir: str, credentials: DataFrame | None = None
) -> DataFrame:
    """Detect secrets per document using rules and formats learned from them and ``credentials``."""
    return summarise_secrets(
        read_corpus_table(spark, data_dir, "documents"), credentials
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different template slot values."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its most distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def set_sketch_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group by Jaccard similarity."""
    return group_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), SIMILARITY
    )
