"""Test the corpus queries and pipeline, including on edge-case rows and empty tables."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from playmart.llm import packing, queries
from playmart.llm.batches import BATCH_BYTES, distribute_library
from playmart.session import run_concurrently
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    write_input_tables,
)

ROW_WISE_QUERIES = [
    queries.language_model_scores,
    queries.predicted_languages,
    queries.page_main_texts,
    queries.document_token_counts,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.deduplicated_passages,
]
OTHER_QUERIES = [
    queries.packed_pieces,
    queries.most_similar_documents,
    queries.filter_interactions,
    corpus_pipeline.run,
]
# Default names of the operators' temporary columns.
INTERNAL_COLUMN_NAMES = (
    """_computed _language _score _row __row _copies _KEY _text _redacted _salt _first
    _rank count""".split()
)


def with_internal_columns(df):
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_returns_one_row_per_edge_case_row(spark, odd_corpus, query):
    result = query(spark, odd_corpus).toArrow()
    assert Counter(result[0].to_pylist()) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    nullable_columns = {"doc_id", "page_id", "url", "item_id", "component_id"}
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns


@pytest.mark.parametrize("query", ROW_WISE_QUERIES + OTHER_QUERIES)
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert collect_dicts(query(spark, empty_corpus)) == []


def test_text_exceeding_batch_size_is_not_truncated(spark, tmp_path):
    benchmark_item = generate_text(200, 20)
    paragraph = f"{generate_text(300, 1000)} "
    long_text = (
        paragraph * (BATCH_BYTES // len(paragraph) + 1)
        + f"{benchmark_item} someone@example.com"
    )
    rows = [*make_edge_case_rows()[:36], {"doc_id": 100, "text": long_text}]
    data_dir = write_input_tables(tmp_path, rows, [benchmark_item])
    num_words = len(long_text.split())

    def collect_long_text_rows(query) -> list[dict]:
        result_df = query(spark.newSession(), data_dir)
        return collect_dicts(result_df.filter(result_df[0] == 100))

    distribute_library(spark)
    queries_to_run = [
        *ROW_WISE_QUERIES,
        queries.packed_pieces,
        queries.most_similar_documents,
    ]
    *row_wise_results, pieces, hits = run_concurrently(
        spark, [partial(collect_long_text_rows, query) for query in queries_to_run]
    )
    actual = {name: value for [row] in row_wise_results for name, value in row.items()}
    assert (actual["n_chars"], actual["n_bytes"], actual["n_words"]) == (
        len(long_text),
        len(long_text),
        num_words,
    )
    assert (actual["lang_pred"], actual["n_email"], actual["item_id"]) == ("en", 1, 0)
    assert (
        row_wise_results[0][0]["n_tokens"] == num_words + 1 and hits[0]["doc_id"] == 100
    )
    assert sum(piece["length"] for piece in pieces) == actual["n_tokens"] + 1


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, odd_corpus, name):
    docs_df = with_internal_columns(make_documents_df(spark, make_edge_case_rows()))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    output_rows = collect_dicts(result_df)
    dropped_ids = Counter(row["doc_id"] for row in make_edge_case_rows()) - Counter(
        row["doc_id"] for row in output_rows
    )
    expected_dropped_ids = {
        "language_id": {40, 41, 42, 43},
        "near_dedup": {3},
        "decontamination": {6},
    }
    # Document 44 mixes languages, so it may be either kept or dropped.
    assert set(dropped_ids) - {44} == expected_dropped_ids.get(name, set())
    assert {row["score"] for row in output_rows} == {"x"}
    assert all(
        row[column] == column for row in output_rows for column in INTERNAL_COLUMN_NAMES
    )


def test_packing_preserves_columns_with_conflicting_names(spark):
    pieces_df = with_internal_columns(
        spark.range(1, 10).select(col("id").alias("length"))
    )
    packed_rows = collect_dicts(packing.pack_pieces(pieces_df, capacity=9))
    assert all(
        row[column] == column for row in packed_rows for column in INTERNAL_COLUMN_NAMES
    )
    occupied_positions = {
        (row["sequence_id"], row["offset"] + i)
        for row in packed_rows
        for i in range(row["length"])
    }
    sequence_ids = {row["sequence_id"] for row in packed_rows}
    assert occupied_positions == {
        (sequence_id, i) for sequence_id in sequence_ids for i in range(9)
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = make_edge_case_rows()[:36]
    benchmark_item = generate_text(200, 20)
    dirty_rows = [
        {"doc_id": 50, "text": "1 2 3"},
        clean_rows[30] | {"doc_id": 51, "text": clean_rows[30]["text"] + " then"},
        {"doc_id": 52, "text": f"{generate_text(52, 50)} {benchmark_item}"},
        {"doc_id": 53, "text": f"{generate_text(53, 50)} someone@example.com"},
    ]
    data_dir = write_input_tables(tmp_path, clean_rows + dirty_rows, [benchmark_item])
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    assert {piece["doc_id"] for piece in pieces} == {*range(36), 53}
    docs_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(spark.read.parquet(f"{tmp_path}/out/pii"))
    }
    assert docs_by_id[53]["text"] == f"{generate_text(53, 50)} <EMAIL>"
    assert docs_by_id[53]["n_chars"] == len(docs_by_id[53]["text"])
    assert all(docs_by_id[row["doc_id"]]["text"] == row["text"] for row in clean_rows)
