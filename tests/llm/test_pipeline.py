"""Integration tests that run the corpus pipeline stages in sequence."""

import runpy
from collections import Counter
from itertools import accumulate
from pathlib import Path

from pyspark.sql.functions import lit

from signalyard.llm.corpus import SCHEMAS
from signalyard.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    load_fixture_rows,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import data_dir, create_df, collect_sorted_rows

PIPELINE = runpy.run_path(
    str(Path(__file__).resolve().parents[2] / "corpus_pipeline.py")
)


def test_each_stage_processes_previous_stage_output(spark):
    (benchmark_text,), *_ = load_fixture_rows("benchmark", "text")
    valid_rows = [
        (n, f"Accept all cookies\n{make_random_text(n)}", "site") for n in range(30)
    ]
    rows_to_drop = [
        (100, "too short"),
        (101, make_random_text(3)),
        (102, f"{make_random_text(102)} {benchmark_text}"),
    ]
    docs = make_documents_df(
        spark, valid_rows + rows_to_drop + make_edge_case_documents()
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("bigint")}
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in PIPELINE["STAGES"][:-1]:
        docs = materialize(stage(spark, docs, data_dir("sf0.001")))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    expected_ids = Counter([*range(30), 9005, 9006, 9007, 9007, None])
    assert ids_by_stage[:3] == [
        expected_ids + Counter([101, 102, 9007]),
        expected_ids + Counter([102]),
        expected_ids,
    ]
    assert (
        ids_by_stage[3].keys() <= expected_ids.keys()
        and max(ids_by_stage[3][doc_id] for doc_id in range(30)) == 3
    )
    assert docs.filter(
        "text LIKE 'Accept%' OR n_chars != length(text) OR row != 'mine'"
    ).isEmpty()

    _, write_token_ids = PIPELINE["STAGES"][-1]
    written_rows = collect_sorted_rows(
        write_token_ids(spark, docs, data_dir("sf0.001")), "start", "n_tokens", "doc_id"
    )
    starts, lengths, doc_ids = zip(*written_rows, strict=True)
    assert Counter(doc_ids) == ids_by_stage[3]
    assert starts == (0, *accumulate(lengths[:-1]))


def test_deduplicates_pages_differing_only_in_view_count(spark):
    page = "\n".join(make_random_text(seed, 100) for seed in range(20))
    docs = make_documents_df(
        spark, [(n, f"{page}\nViews: {7 * 10**n:,}") for n in range(6)]
    )
    for _, stage in PIPELINE["STAGES"][:2]:
        docs = stage(spark, docs, data_dir("sf0.001"))
    assert collect_sorted_rows(docs, "text") == [(f"{page}\nViews: 7",)]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for table_name in ("documents", "benchmark"):
        create_df(spark, [], SCHEMAS[table_name]).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    result_df = PIPELINE["run"](spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
