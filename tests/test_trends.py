"""Tests for batch folders, folder polling and streaming rankings. All posts are synthetic."""

import logging
import random
from collections import Counter
from functools import partial

import pytest

from signalyard.jobs.trends import poll_batch_folders
from signalyard.operators.leaders import top_hashtags_by_step
from signalyard.sources.batch_folders import BatchFolders
from signalyard.sources.files import FileSystem
from signalyard.streaming.hashtags import RANKINGS, BatchFolderWriter, keep_rankings
from tests.support import create_df, make_post_row, collect_sorted_rows

COUNTS_SCHEMA = "batch_ms bigint, hashtag string, count bigint"
FIRST_BATCH_MS = 1_704_067_205_000


def read_output_lines(folder) -> list[str]:
    assert (folder / "_SUCCESS").exists()
    return [
        line
        for part_file in sorted(folder.glob("part*"))
        for line in part_file.read_text().splitlines()
    ]


def test_late_message_triggers_reranking_of_its_batch_folder(
    spark, feed, namespace, tmp_path, monkeypatch
):
    monkeypatch.delattr(FileSystem, "glob")
    writer = BatchFolderWriter(spark, f"{tmp_path}/out/counts")
    poll = partial(poll_batch_folders, writer.folders, namespace, 5)
    feed(
        writer.start,
        "post_messages",
        [make_post_row(0, "a", "a", "b"), make_post_row(6, "c")],
    )
    assert collect_sorted_rows(poll()) == [(1, "#a", 2), (2, "#b", 1)]
    feed(writer.start, "post_messages", [make_post_row(1, "b", "b", "b")])
    assert read_output_lines(tmp_path / f"out/counts-{FIRST_BATCH_MS}") == [
        "#b 4",
        "#a 2",
    ]
    assert (
        collect_sorted_rows(poll())
        == collect_sorted_rows(poll())
        == [(1, "#b", 4), (2, "#a", 2)]
    )


def test_preview_lines_are_fetched_only_when_info_logging_is_enabled(
    spark, feed, tmp_path, monkeypatch, caplog
):
    writer = BatchFolderWriter(spark, f"{tmp_path}/out/counts")
    with caplog.at_level(logging.INFO, "signalyard"):
        feed(
            writer.start,
            "post_messages",
            [make_post_row(0, *"abcdefghijkl"), make_post_row(6, "m")],
        )
    assert caplog.messages == [
        f"batch {FIRST_BATCH_MS}: #{tag} 1" for tag in "abcdefghij"
    ]
    monkeypatch.delattr("signalyard.streaming.hashtags.first_lines")
    with caplog.at_level(logging.WARNING, "signalyard"):
        feed(writer.start, "post_messages", [make_post_row(11, "n")])
    assert read_output_lines(tmp_path / f"out/counts-{FIRST_BATCH_MS + 5000}") == [
        "#m 1"
    ]


def test_interrupted_publish_completes_on_retry_without_double_counting(
    spark, namespace, tmp_path, monkeypatch
):
    folders = BatchFolders(spark, f"{tmp_path}/counts")
    original_publish = FileSystem.publish
    counts_df = create_df(spark, [(5000, "#a", 1), (10_000, "#a\n", 2)], COUNTS_SCHEMA)
    folders.publish(counts_df, "first")

    def fail_on_one_folder(fs, staging_path, path):
        if path == f"{tmp_path}/counts-5000":
            raise OSError("lost")
        original_publish(fs, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(FileSystem, "publish", fail_on_one_folder)
        folders.publish(counts_df, "second")
    assert collect_sorted_rows(poll_batch_folders(folders, namespace, 5)) == [
        (1, "#a\n", 2),
        (2, "#a", 1),
    ]
    for publish_id in ("second", "second", "third"):
        folders.publish(counts_df, publish_id)
    assert collect_sorted_rows(folders.read()) == [
        (5000, "#a", 3, 1),
        (10_000, "#a\n", 6, 1),
    ]
    assert collect_sorted_rows(poll_batch_folders(folders, namespace, 5)) == [
        (1, "#a\n", 6),
        (2, "#a", 3),
    ]


def test_rankings_preserve_totals_across_failures_and_late_messages(
    spark, feed, namespace
):
    job = partial(keep_rankings, spark, namespace=namespace, k=2)
    feed(
        job,
        "post_messages",
        [make_post_row(0, "a", "a", "b", "c"), make_post_row(5, "b")],
    )
    feed(
        job,
        "post_messages",
        [make_post_row(1, "c", "c"), make_post_row(15, "a", "a")],
        failing_table="rankings",
    )
    feed(job, "post_messages", [make_post_row(20)])
    rankings = collect_sorted_rows(namespace.table("rankings", RANKINGS).scan())
    assert [(batch_ms - FIRST_BATCH_MS, *rest) for batch_ms, *rest in rankings] == [
        (0, 1, "#a", 2),
        (0, 2, "#b", 1),
        (5000, 1, "#c", 3),
        (5000, 2, "#a", 2),
        (15_000, 1, "#a", 4),
        (15_000, 2, "#c", 3),
    ]


def test_totals_use_rocksdb_state_with_changelog_checkpointing(
    spark, feed, namespace, tmp_path
):
    job = partial(keep_rankings, spark, namespace=namespace, k=1)
    feed(job, "post_messages", [make_post_row(0, *(f"tag{i}" for i in range(20_000)))])
    feed(job, "post_messages", [make_post_row(5, "tag777")])
    rankings = collect_sorted_rows(
        namespace.table("rankings", RANKINGS).scan(), "hashtag", "weight"
    )
    assert rankings == [("#tag0", 1), ("#tag777", 2)]
    first_changelog_bytes, second_changelog_bytes = (
        sum(
            file.stat().st_size
            for file in tmp_path.glob(f"checkpoint/state/0/*/{version}.changelog")
        )
        for version in (1, 2)
    )
    assert 0 < second_changelog_bytes < first_changelog_bytes / 100
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_top_hashtags_across_multiple_block_levels_match_running_counts(spark):
    rng = random.Random(1)
    totals = Counter()
    updates = []
    expected = []
    for step in sorted(rng.sample(range(40), 25)):
        tags = rng.choices("abcdefgh", k=3)
        totals.update(tags)
        updates += [(step, tag, totals[tag]) for tag in set(tags)]
        top_k = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        expected += [(step, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    updates_df = create_df(spark, updates, "step bigint, hashtag string, count bigint")
    assert (
        collect_sorted_rows(
            top_hashtags_by_step(updates_df, k=3, steps=40, block_steps=4)
        )
        == expected
    )
