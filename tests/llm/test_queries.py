"""Test the built-in corpus queries' schemas and row keys, and compare results with reference SQL."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from signalyard.llm import queries, sql
from signalyard.llm.corpus import SCHEMAS
from tests.llm.support import (
    load_fixture_rows,
    make_edge_case_documents,
    make_random_text,
    make_fuzz_texts,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    data_dir,
    collect_sorted_rows,
)

LEADING_COLUMNS = {
    queries.line_frequency_quality: (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean"
    ),
    queries.nearest_example_toxicity: "doc_id long, held_out boolean, score double, predicted int",
    queries.orc_token_ids: "doc_id long, start long, n_tokens long, ids_crc32 long",
    queries.wildcard_url_filter: "page_id long, host string, path string, rule string, verdict string",
    queries.simhash_near_duplicates: "doc_id long, fingerprint string, component_id long",
    queries.warc_capture_index: (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    ),
    queries.water_filling_mix: "doc_id long, size long, source_size long, target double, taken long",
    queries.anchored_personal_data: (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "spans string"
    ),
    queries.learned_format_secrets: (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ),
    queries.template_decontamination: "doc_id long, contaminated boolean",
    queries.set_sketch_near_duplicates: "doc_id long, n_shingles long, component_id long, kept boolean",
}
STATED_IN_SQL = {
    queries.line_frequency_quality: sql.QUALITY_VERDICTS,
    queries.wildcard_url_filter: sql.URL_VERDICTS,
    queries.warc_capture_index: sql.CAPTURE_INDEX,
    queries.source_divergence_audit: sql.SOURCE_DIVERGENCES,
}
URL_PIECES = "/ / /. . ? # @ :80 %61 %2F % + É www. example .net .ORG /en/ /fr/ casino .exe".split()


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    """Write the smallest fixture tables plus edge-case documents, malformed URLs and duplicate pages."""
    lines = [
        "Home | About\n",
        "PAGE 12\n",
        "page 99!\n",
        "---\n",
        "\n",
        f"{make_random_text(0, 12)}\n",
        "word ",
    ]
    templated_rows = [
        (n, text, "shop")
        for n, text in enumerate(make_fuzz_texts(lines, 40, 6), 10_000)
    ]
    urls = [
        None,
        "",
        "no scheme",
        *(f"s://{suffix}" for suffix in make_fuzz_texts(URL_PIECES, 3_000, 5)),
    ]
    payloads = [None, "", "é" * 49, "é" * 50, make_random_text(1)]
    pages = [
        (n, url, payloads[n % len(payloads)]) for n, url in enumerate(urls, 10_000)
    ]
    extra_rows_by_table = {
        "documents": [
            (doc_id, text, None, host, None)
            for doc_id, text, host in make_edge_case_documents() + templated_rows
        ],
        "pages": [*pages, *pages[:10], (None, "s://a.net/", make_random_text(1))],
    }
    output_dir = tmp_path_factory.mktemp("odd")
    for table_name, extra_rows in extra_rows_by_table.items():
        fixture_rows = load_fixture_rows(
            table_name, *StructType.fromDDL(SCHEMAS[table_name]).names
        )
        pq.write_table(
            create_arrow_table(fixture_rows + extra_rows, SCHEMAS[table_name]),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", STATED_IN_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), STATED_IN_SQL[query], odd_tables)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_query_has_expected_schema_and_preserves_row_keys(spark, query):
    result_df = query(spark, data_dir("sf0.001"))
    expected_schema = StructType.fromDDL(LEADING_COLUMNS[query])
    assert (
        result_df.schema[: len(expected_schema)].simpleString()
        == expected_schema.simpleString()
    )
    key_column = expected_schema.names[0]
    table_name = {"doc_id": "documents", "page_id": "pages"}[key_column]
    assert collect_sorted_rows(result_df, key_column) == sorted(
        load_fixture_rows(table_name, key_column)
    )
