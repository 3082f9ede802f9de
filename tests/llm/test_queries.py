"""Test the queries and the pipeline on the sample tables and on empty tables of the same schema."""

import zlib
from collections import Counter
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from authlens.jobs.statements import get_job_sql
from authlens.llm import queries
from authlens.llm.steps import step_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
LEADING_COLUMNS = {
    queries.toxicity_scores: PREDICTIONS_SCHEMA,
    queries.quality_scores: PREDICTIONS_SCHEMA,
    queries.packed_sequences: PIECES_SCHEMA,
    queries.similar_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.repeated_string_removal: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.duplicate_embeddings: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.repeated_line_removal: "doc_id bigint, text string",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    queries.duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    corpus_pipeline.run: PIECES_SCHEMA,
}
TABLES = ("documents", "labels", "embeddings")


@cache
def column_by_id(folder, table, column):
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, sample_dir, tmp_path, query
):
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


def test_repeated_string_removal_matches_reference_sql(spark, sample_dir):
    folder = sample_dir("sf0.001")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(get_job_sql(queries.repeated_string_removal)).fetchall()
    actual = queries.repeated_string_removal(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    "query, column",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, query, column):
    folder = sample_dir("sf0.1")
    labels = column_by_id(folder, "labels", column)
    rows = query(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    for label in (0, 1):
        assert (
            confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        ), confusion_matrix


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    folder = sample_dir("sf0.001")
    docs_df = queries.read(spark, folder, "documents")
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, 0, 0)
    ]
    docs_df = with_clashing_columns(
        docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema).coalesce(1))
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(step_table(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, doc_deduped, mixed, pieces = (
        df.collect() for df in stage_dfs[1:]
    )

    def count_words(rows):
        return sum(len(split_words(row.text)) for row in rows)

    def get_ids(rows):
        return {row.doc_id for row in rows}

    quality_labels = column_by_id(folder, "labels", "quality")
    assert {
        quality_labels[doc_id] for doc_id in quality_labels.keys() - get_ids(filtered)
    } == {0}
    assert get_ids(filtered) > get_ids(line_deduped) >= get_ids(doc_deduped) > get_ids(
        mixed
    ) and len(line_deduped) > len(doc_deduped)
    assert (
        count_words(filtered)
        > count_words(line_deduped)
        > count_words(doc_deduped)
        == pytest.approx(count_words(mixed), rel=1e-3)
    )
    assert len({row.text for row in doc_deduped}) == len(doc_deduped)
    assert all(row.n_chars == len(row.text) for row in mixed)
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_filter_after_line_removal_does_not_recompute_split(spark):
    text = "\n".join(map(str, range(3000)))
    result_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, [(1, text), (2, text)]), ""
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )
    assert [row.doc_id for row in result_df.collect()] == [1]
