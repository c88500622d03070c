"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row hash host lines size draw copies kept tie place spans counts score fingerprint "
    "tokens offset shard values weight target epochs cut digest payload page _key_hash removed_lines"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int = 60) -> str:
    """Generate random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("gklmnprstuio", k=6)) for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, empty and long texts, duplicate rows and IDs."""
    return [
        (9001, None, "odd"),
        (9002, "", "odd"),
        (9003, " \t\r\n\x0b\x0c ", None),
        (9004, "one", "odd"),
        (
            9005,
            "Größe İstanbul ΟΔΟΣ 漢字\u00a0とかな 🙂 e\u0301 \x00 \x1c \u2028 end",
            "ödd",
        ),
        (9006, make_random_text(9006, 80_000), "odd"),
        (9007, make_random_text(9007), "odd"),
        (9007, make_random_text(9007), "odd"),
        (9007, make_random_text(9008), None),
        (None, make_random_text(9009), "odd"),
        (None, None, None),
        (-5, "x" * 20_000, "odd"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    return with_conflicting_columns(
        create_df(spark, padded_rows, "doc_id bigint, text string, source string")
    )


def load_fixture_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def load_fixture_documents() -> list[tuple]:
    return load_fixture_rows("documents", "doc_id", "text", "source")


def make_fuzz_texts(fragments: list[str], count: int, length: int = 25) -> list[str]:
    """Generate texts from random ``fragments`` to fuzz a scanner with near matches."""
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=length)) for _ in range(count)]
