"""Test the token store's lossless round trip and ORC file layout."""

import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from signalyard.llm.queries import load_word_vocabulary
from signalyard.llm.token_store import (
    OrcLayout,
    checksum_tokens,
    read_tokens,
    write_tokens,
)
from signalyard.llm.word_encoder import TextEncoder, WordEncoder
from tests.llm.support import (
    make_documents_df,
    load_fixture_documents,
    make_edge_case_documents,
    make_random_text,
    make_fuzz_texts,
)
from tests.support import executed_plan


def get_byte_bpe_path() -> Path:
    return Path(load_word_vocabulary().path).with_name("byte_bpe_50k.json")


def test_word_encoder_matches_text_encoder():
    fragments = [
        *"abZ.,.,'s  \n\t\x0b7!İΣßé\u0301\u00a0\u2028\x1c\x00漢🙂",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(["", "a", ".", "", *make_fuzz_texts(fragments, 3000, 12)])
    tokenizer_json = Path(load_word_vocabulary().path).read_text("utf-8")
    small_cache_encoder = WordEncoder(tokenizer_json, max_words=50)
    expected = TextEncoder(tokenizer_json).encode(texts)
    actual = pa.concat_arrays(
        map(small_cache_encoder.encode, [texts[:1], texts[1:1000], texts[1000:]])
    )
    assert actual == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(get_byte_bpe_path().read_text("utf-8"))


def test_tokens_round_trip_in_doc_id_order(spark, tmp_path):
    rows = load_fixture_documents()[::-1] + make_edge_case_documents()
    store_dir = str(tmp_path / "store")
    write_tokens(make_documents_df(spark, rows), store_dir, load_word_vocabulary())
    stored_rows = read_tokens(spark, store_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, _ in rows
    ]

    assert sorted(((row.doc_id, row.tokens) for row in stored_rows), key=str) == sorted(
        expected, key=str
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.tokens) for row in stored_rows[:-1]),
    ]
    assert checksum_tokens(read_tokens(spark, store_dir)).orderBy(
        "start"
    ).collect() == [
        (*row[:3], zlib.crc32(np.array(row.tokens, "<u4"))) for row in stored_rows
    ]


def test_orc_files_have_stripes_bloom_filters_and_predicate_pushdown(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    text = make_random_text(0, 20)
    vocabulary = replace(
        load_word_vocabulary(), path=str(get_byte_bpe_path()), by_word=False
    )
    docs = make_documents_df(spark, [(2 * n, text) for n in range(4000)])
    write_tokens(
        docs, store_dir, vocabulary, OrcLayout(stripe_bytes=1 << 16, compression="none")
    )

    largest_shard_path = max(
        Path(store_dir, "shards").glob("*.orc"), key=lambda path: path.stat().st_size
    )
    shard = orc.ORCFile(largest_shard_path)
    assert (shard.file_version, shard.row_index_stride) == ("0.12", 1000)
    assert shard.nstripes > 1
    jvm_apache = spark._jvm.org.apache
    options = jvm_apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm_apache.orc.OrcFile.createReader(
        jvm_apache.hadoop.fs.Path(str(largest_shard_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(
        marker in footer for marker in ("ROW_INDEX", "BLOOM_FILTER", "DIRECT_V2")
    )

    filtered_df = read_tokens(spark, store_dir).filter("doc_id IN (700, 701)")
    assert "In(doc_id, [700,701])" in executed_plan(filtered_df)
    ((_, start, n_tokens, tokens),) = filtered_df.collect()
    assert start == 350 * n_tokens
    assert Tokenizer.from_file(vocabulary.path).decode(tokens[:-1]) == text


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []), str(tmp_path / "store"), load_word_vocabulary()
    )
    assert checksum_tokens(read_tokens(spark, str(tmp_path / "store"))).count() == 0
