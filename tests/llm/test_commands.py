"""CLI tests for the corpus jobs. All texts and credentials are synthetic."""

import pytest

from signalyard.cli import build_parser, main
from signalyard.llm.commands import COMMANDS
from signalyard.llm.queries import load_word_vocabulary
from signalyard.llm.token_store import read_tokens
from tests.llm.support import make_documents_df, make_random_text
from tests.support import data_dir, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command and returns its new output directory."""

    def run_command(command: str, *options: str) -> str:
        output_dir = str(tmp_path / command)
        main([command, *options, f"--output={output_dir}"], build_parser(COMMANDS))
        return output_dir

    return run_command


def test_redact_mix_and_tokenize_end_to_end(spark, run, tmp_path):
    rows = [(1, "use token=not-a-real-one here", "a=b"), (2, "left out", "other")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    redacted_dir = run("redact-secrets", f"--docs={tmp_path}/docs")
    mixed_dir = run(
        "mix",
        f"--docs={redacted_dir}",
        "--weight=a=b=1",
        "--budget=9",
        "--max-epochs=2",
    )
    assert (
        collect_sorted_rows(spark.read.parquet(mixed_dir), "text")
        == [("use [assign] here",)] * 2
    )

    tokenizer_args = [
        f"--tokenizer={load_word_vocabulary().path}",
        "--end-id=7",
        "--by-word",
    ]
    first, second = collect_sorted_rows(
        read_tokens(spark, run("tokenize", f"--docs={mixed_dir}", *tokenizer_args))
    )
    assert (first[1], second[1], second[3][-1]) == (0, first[2], 7)


def test_pages_are_filtered_and_archived(spark, run):
    pages_arg = f"--pages={data_dir('sf0.001')}/pages.parquet"
    verdicts_df = spark.read.parquet(
        run("filter-urls", pages_arg, "--block=**", "--allow=*.org/**")
    )
    assert {
        host[-4:]
        for (host,) in collect_sorted_rows(
            verdicts_df.filter("verdict = 'allow'"), "host"
        )
    } == {".org"}
    index_df = spark.read.parquet(f"{run('archive', pages_arg)}/index")
    assert collect_sorted_rows(index_df, "position") == [
        (position,) for position in range(verdicts_df.count())
    ]


def test_deduplicates_by_overlap_and_compares_sources(spark, run, tmp_path):
    rows = [
        (1, make_random_text(1), "a"),
        (2, f"{make_random_text(1)} again", "a"),
        (3, make_random_text(3), "b"),
    ]
    make_documents_df(spark, rows).selectExpr("*", "'en' AS lang").write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_dir = run("deduplicate-by-overlap", f"--docs={tmp_path}/docs")
    assert collect_sorted_rows(spark.read.parquet(deduplicated_dir), "doc_id") == [
        (1,),
        (3,),
    ]
    audit_dir = run(
        "compare-sources",
        f"--docs={deduplicated_dir}",
        "--min-documents=1",
        "--top-terms=1",
    )
    parts = collect_sorted_rows(spark.read.parquet(audit_dir), "source", "part")
    assert parts == [("a", "pair"), ("a", "term"), ("b", "pair"), ("b", "term")]


def test_repair_chats_audit_cost_equals_sum_of_edit_costs(spark, run):
    output_dir = run(
        "repair-chats", f"--turns={data_dir('sf0.01')}/conversations.parquet"
    )
    turns_df, audit_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("turns", "audit")
    )
    assert (
        collect_sorted_rows(turns_df.groupBy("conv_id").sum("cost"))
        == collect_sorted_rows(audit_df, "conv_id", "cost")
        != []
    )
