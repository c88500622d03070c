"""Test decontamination on synthetic questions and the fixture corpus."""

import random
import re

from signalyard.llm import decontamination
from signalyard.llm.benchmark_forms import BenchmarkIndex, ContaminationRules
from signalyard.llm.bloom import apply_bloom_filter
from signalyard.llm.decontamination import drop_contaminated, flag_contaminated
from signalyard.llm.queries import template_decontamination
from signalyard.scratch import materialize
from tests.llm.plain_templates import reference_contamination
from tests.llm.support import (
    make_documents_df,
    load_fixture_rows,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, executed_plan, create_df, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the shop and then meets {} there, who has walked {} {} from home. "
    "How much further than {} has {} gone when {} gets back?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 5, "miles", "Ann", "Tom", "he"
)
INSTRUCTION = "Read the following question and choose the single best answer from the options that are given:"
SHORT_BENCHMARK_ITEM = "what colour has a ripe lemon"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id bigint, text string")
    )


def test_flags_copies_and_consistent_substitutions_but_not_template_only_matches(spark):
    leaks = {
        BENCHMARK_ITEM: (1, 1.0, 0),
        BENCHMARK_ITEM.upper().replace(" ", " |\n"): (1, 1.0, 0),
        BENCHMARK_ITEM.lower(): (1, 1.0, 0),
        BENCHMARK_ITEM.title(): (1, 1.0, 0),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Raj", "nine", "km", "Raj", "Zoë", "she"
        ): (1, 1.0, 9),
        QUESTION_TEMPLATE.format(
            "Tom", 3, "miles", "Ann", 5, "hours", "Sue", "Max", "he"
        ): (1, 16 / 31, 0),
        " ".join(BENCHMARK_ITEM.split()[:15]): (1, 15 / 31, 0),
        f"{make_random_text(7, 60_000)} {SHORT_BENCHMARK_ITEM}?": (None, 1.0, 0),
    }
    clean = [
        QUESTION_TEMPLATE.format(
            "Bob", 4, "miles", "Eve", 6, "hours", "Sue", "Max", "he"
        ),
        " ".join(BENCHMARK_ITEM.split()[:9]),
        "10 20 30 40 50 60 70 80 90",
        *["yes or no"] * 21,
    ]
    rows = [
        (n, f"{make_random_text(n)} {text} {make_random_text(-n)}")
        for n, text in enumerate([*leaks, *clean])
    ]
    items = [
        (2, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "yes or no"),
    ]
    items = make_benchmark_df(spark, [*items, (6, "1 2 3 4 5 6 7 8 9")])
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (0, make_random_text(0)), *make_edge_case_documents()]
    )

    flagged_df = flag_contaminated(docs_df, items)
    assert flagged_df.count() == docs_df.count()
    actual = collect_sorted_rows(
        flagged_df.where("contaminated"),
        "doc_id",
        "item_id",
        "coverage",
        "changed_slots",
    )
    assert actual == [
        (0, *leaks[BENCHMARK_ITEM]),
        *((n, *leak) for n, leak in enumerate(leaks.values())),
    ]
    assert collect_sorted_rows(flagged_df.where("doc_id = 0"), "n_items") == [
        (0,),
        (2,),
        (2,),
    ]
    assert flagged_df.where("n_common_items = 1").count() == 21
    decontaminated_df = drop_contaminated(docs_df, items)
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id") == collect_sorted_rows(
        flagged_df.where("NOT contaminated"), "doc_id"
    )


def test_flags_slot_heavy_question_unless_name_mapping_is_inconsistent(spark):
    question = "{} drives {} {} in {} hours. How many {} does {} drive in {} hours?"
    rows = [
        (1, question.format("Omar", 45, "miles", 3, "miles", "Omar", 7)),
        (2, question.format("Omar", 45, "miles", 3, "miles", "Lena", 7)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, question.format("Alice", 60, "km", 2, "km", "Alice", 5))]
    )
    flagged_df = flag_contaminated(make_documents_df(spark, rows), benchmark_df)
    assert collect_sorted_rows(flagged_df, "doc_id", "coverage", "changed_slots") == [
        (1, 1.0, 7),
        (2, None, None),
    ]


def test_flags_short_items_cjk_items_and_multiword_slot_values(spark):
    question = (
        "{} has {} apples and gives {} of them away. How many apples does {} have left?"
    )
    cjk_question = "小明有{}个苹果，他给了小红{}个，请问小明现在还剩下几个苹果？"
    items = [
        "Who wrote Finnegans Wake?",
        cjk_question.format("五", "两"),
        question.format("Al", 5, 2, "Al"),
    ]
    leaks = [
        ("Who wrote Finnegans Wake?", 0, 0),
        (
            f"{make_random_text(1)} WHO wrote finnegans\nwake {make_random_text(2)}",
            0,
            0,
        ),
        (f"今天的作业是{cjk_question.format('五', '两')}请认真完成", 1, 0),
        (cjk_question.format("二十五", 12), 1, 2),
        (
            question.format("Exercise Mary Jane", "twenty-five", "3 1/2", "Mary Jane"),
            2,
            4,
        ),
        (question.format("Jean-Luc", "one hundred and six", "Two", "Jean-Luc"), 2, 4),
        (question.format("Al", 70, 2, "Al").lower(), 2, 1),
    ]
    clean = ["Who wrote Moby Dick?", "Who wrote Finnegans", "小明有五个苹果。"]
    clean.append(question.format("Bo", 6, 3, "Cy"))
    docs_df = make_documents_df(
        spark, list(enumerate([*(text for text, *_ in leaks), *clean]))
    )
    flagged_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, list(enumerate(items)))
    )
    actual = collect_sorted_rows(
        flagged_df.where("contaminated"),
        "doc_id",
        "item_id",
        "changed_slots",
        "coverage",
    )
    assert actual == [(doc_id, *leak[1:], 1.0) for doc_id, leak in enumerate(leaks)]


def test_shared_instruction_causes_no_false_positives_or_join_fanout(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (n, f"{INSTRUCTION} What {make_random_text(n, 2 + n % 20)}?")
            for n in range(300)
        ],
    )
    clean = [
        (n, f"{INSTRUCTION} What {make_random_text(n, 20)}?") for n in range(1000, 1300)
    ]
    leaks = [
        (0, f"{INSTRUCTION} What {make_random_text(0, 2)}?"),
        (19, make_random_text(19, 21)),
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, clean + leaks), benchmark_df
    ).where("contaminated")
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "item_id") == [
        (0, 1, 0),
        (19, 1, 19),
    ]
    index = BenchmarkIndex(benchmark_df, ContaminationRules())
    assert (
        decontamination._match_windows(
            make_documents_df(spark, clean + leaks), index
        ).count()
        < 100
    )


def test_random_variations_match_reference(spark):
    rng = random.Random(0)
    slot_values = {
        "N": ["Tom", "Ann", "Mary Jane"],
        "Q": ["3", "12", "twenty-five"],
        "U": ["km", "miles"],
    }

    def render_template(template: list[str], mutation_rate: float) -> str:
        bindings = {
            slot: rng.choice(slot_values[slot[0]])
            for slot in ("N1", "N2", "Q1", "Q2", "U1")
        }
        return " ".join(
            (
                rng.choice(slot_values.get(word[0], ["other"]))
                if rng.random() < mutation_rate
                else bindings.get(word, word)
            )
            for word in template
        )

    words = [*make_random_text(0, 12).split(), "N1", "N2", "Q1", "Q2", "U1"]
    prefix = INSTRUCTION.lower().split()
    templates = [
        prefix * (n % 3 == 0) + rng.choices(words, k=rng.randint(3, 30))
        for n in range(24)
    ]
    items = list(
        dict.fromkeys(
            render_template(template, 0) for template in templates + templates[:2] * 5
        )
    )
    suffixes = (template[rng.choice([0, 0, 4, 14]) :] for template in templates * 8)
    texts = [
        rng.choice([str, str, str.lower])(render_template(suffix, rng.choice([0, 0.1])))
        for suffix in suffixes
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    flagged_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, list(enumerate(items)))
    )
    expected = reference_contamination(texts, items)
    assert (
        collect_sorted_rows(
            flagged_df.where("contaminated"), "doc_id", "n_items", "coverage"
        )
        == expected
    )
    assert 30 < len(expected) < len(texts) - 30


def test_fixture_corpus_matches_substring_search_without_python_udfs(
    spark, monkeypatch
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^ .,!\n]+', text.upper()))} "

    items = [
        normalize(text)
        for (text,) in load_fixture_rows("benchmark", "text", scale="sf0.01")
    ]
    texts = {
        n: normalize(text)
        for n, text in load_fixture_rows("documents", "doc_id", "text", scale="sf0.01")
    }
    expected = [
        (n,) for n, text in texts.items() if any(item in text for item in items)
    ]
    intermediate_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    flagged_df = template_decontamination(spark, data_dir("sf0.01"))
    assert (
        expected
        and collect_sorted_rows(flagged_df.where("contaminated"), "doc_id") == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian",
        "".join(map(executed_plan, [*intermediate_dfs, flagged_df])),
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(2_000_000).selectExpr(
        "id < 1000000 AS wanted", "xxhash64(id) AS hash"
    )
    match_counts = dict(
        apply_bloom_filter(keys_df, keys_df.where("wanted"), "hash")
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert match_counts[True] == 1_000_000 and match_counts.get(False, 0) < 100
