"""Test that WARC archives round-trip exactly and the capture index matches an in-memory sort."""

import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from signalyard.llm.capture_index import build_capture_index
from signalyard.llm.loser_tree import merge_runs
from signalyard.llm.warc import read_captures, read_payloads, write_archives
from signalyard.llm.warc_records import encode_record, read_records
from tests.llm.support import (
    load_fixture_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import timestamp_at, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 37])
def test_loser_tree_merge_matches_sort(count):
    rng = random.Random(count)
    runs = [
        sorted((rng.randrange(20),) for _ in range(rng.randrange(9)))
        for _ in range(count)
    ]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_round_trip_with_revisits(spark, tmp_path):
    shared_html, short_html = "é" * 50, "x" * 99
    responses = load_fixture_rows("pages", "page_id", "url", "html") + [
        (101, "http://a.com/ü ber\r\nWARC-Type: revisit", shared_html),
        (101, "http://a.com/ü ber\r\nWARC-Type: revisit", shared_html),
        (103, "http://a.com/", short_html),
        (104, "", short_html),
        (105, None, None),
        (106, "http://a.com/", ""),
        (
            107,
            "http://a.com/long",
            f"\r\n\r\nWARC/1.1\r\n\x00{make_random_text(1, 200_000)}\r\n\r\n",
        ),
    ]
    revisits = [(102, None, shared_html), (None, "http://b.com/", shared_html)]
    crawl_dir = str(tmp_path / "my crawl")
    write_archives(
        with_conflicting_columns(create_df(spark, revisits + responses, PAGES_SCHEMA)),
        crawl_dir,
    )
    Path(crawl_dir, "archives", "left-by-a-lost-executor.warc.gz").write_bytes(
        b"\x1f\x8b"
    )

    def describe_payload(page_id, _, html):
        payload = (html or "").encode()
        return page_id, len(payload), hashlib.sha256(payload).hexdigest()

    captures_df = read_captures(spark, crawl_dir)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(
        collect_sorted_rows(build_capture_index(captures_df), *columns)
    ) == Counter(
        [(*describe_payload(*row), "response", None) for row in responses]
        + [(*describe_payload(*row), "revisit", 101) for row in revisits]
    )
    expected_payloads = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in responses
    )
    assert (
        Counter(collect_sorted_rows(read_payloads(captures_df, crawl_dir)))
        == expected_payloads
    )
    archive_path = Path(crawl_dir, "archives", captures_df.first().archive)
    assert gzip.decompress(archive_path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: re"
    )


def test_index_is_globally_sorted_when_hot_url_spans_many_ranges(spark, tmp_path):
    rng = random.Random(0)
    crawl_dir = str(tmp_path / "crawl")
    sites = [rng.choice(["hot", f"s{rng.randrange(40)}"]) for _ in range(600)]
    rows = [
        (
            page_id,
            f"http://{rng.choice(['', 'WWW.'])}{site}.org/",
            make_random_text(page_id % 200),
            timestamp_at(rng.randrange(50) / 8),
        )
        for page_id, site in enumerate(sites)
    ]
    write_archives(
        create_df(spark, rows, f"{PAGES_SCHEMA}, seen timestamp"),
        crawl_dir,
        col("seen"),
        archive_bytes=20_000,
    )
    assert len(list(Path(crawl_dir, "archives").glob("*.warc.gz"))) > 10

    versions, expected = Counter(), []
    for url_key, fetched_at, page_id in sorted(
        (f"org,{sites[n]})/", ts, n) for n, _, _, ts in rows
    ):
        versions[url_key] += 1
        expected.append(
            (len(expected), url_key, versions[url_key], fetched_at, page_id)
        )
    index_df = build_capture_index(
        read_captures(spark, crawl_dir), captures_per_merge=50
    )
    assert (
        collect_sorted_rows(
            index_df, "position", "url_key", "version", "fetched_at", "page_id"
        )
        == expected
    )


def test_rejects_corrupt_records():
    # Corrupt the record deliberately, first with a wrong digest and then by truncating it.
    record = encode_record(
        {"page_id": 1, "url": "s://a", "date": "2024-01-01T00:00:00Z"}, b"x", "00", None
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(record)))
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(record[:-5])))


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert (
        build_capture_index(read_captures(spark, str(tmp_path / "crawl"))).count() == 0
    )
