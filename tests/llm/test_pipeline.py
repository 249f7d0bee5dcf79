"""Tests for the corpus pipeline."""

import hashlib
import json

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from crashlake.llm.corpus import deduplicate_documents, read_corpus
from crashlake.llm.language import identify_languages
from crashlake.llm.queries import build_language_identifier, build_training_mixture
from crashlake.sources.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def run_stages(spark, documents_df):
    for name, stage in corpus_pipeline.STAGES:
        yield (documents_df := materialize(stage(spark, documents_df, ""), name))


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark):
    text = generate_random_text(1, 100)
    edge_case_rows = [
        (0, None),
        (1, ""),
        (2, "123"),
        (3, text),
        (4, text.upper()),
        (5, f"{text} more"),
        (6, generate_random_text(2, 50_000)),
    ]
    clean_rows = [
        (doc_id, generate_random_text(doc_id, 1000)) for doc_id in range(10, 40)
    ]
    rows = [(*row, "en", None) for row in edge_case_rows] + [
        (*row, None, "web") for row in [*clean_rows, clean_rows[0], (None, "no id")]
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    *filtered_dfs, tokens_df = run_stages(spark, documents_df)

    ids_by_stage = [
        sorted(row.doc_id for row in stage_df.collect())
        for stage_df in (*filtered_dfs, tokens_df)
    ]
    assert ids_by_stage[:3] == [
        [*retained_ids, *range(10, 40)]
        for retained_ids in ([3, 4, 5, 6], [4, 5, 6], [4, 6])
    ]
    assert (
        set() < set(ids_by_stage[3]) < set(ids_by_stage[2])
        and ids_by_stage[4] == ids_by_stage[3]
    )
    for stage_df in filtered_dfs:
        assert stage_df.dtypes == documents_df.dtypes and set(
            stage_df.collect()
        ) <= set(documents_df.collect())


def test_language_and_mixing_stages_match_their_operators_without_shuffle(
    spark, small_dir
):
    documents_df = read_corpus(spark, small_dir, "documents")
    expected_by_stage = {
        corpus_pipeline.keep_known_languages: identify_languages(
            documents_df, build_language_identifier(documents_df)
        ).filter("accepted"),
        corpus_pipeline.mix_sources: build_training_mixture(documents_df)
        .sample()
        .filter("sampled"),
    }
    for stage, expected_df in expected_by_stage.items():
        result_df = stage(spark, documents_df, small_dir)
        assert "Exchange" not in get_physical_plan(result_df)
        assert collect_sorted_rows(result_df.select("doc_id")) == collect_sorted_rows(
            expected_df.select("doc_id")
        )


def test_deduplication_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "one", "en"),
        (1, "uno", "es"),
        (1, None, None),
        (2, "two", "en"),
        (2, "two", "de"),
        (None, "none"),
    ]
    forward, backward = (
        collect_sorted_rows(
            deduplicate_documents(create_documents_df(spark, input_rows))
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and [row[0] for row in forward] == [1, 2]
    assert {row[:3] for row in forward} <= set(rows)


def test_empty_input_returns_no_rows(spark):
    assert [
        stage_df.count()
        for stage_df in run_stages(spark, create_documents_df(spark, []))
    ] == [0] * 5


def test_output_is_deduplicated_and_tokenization_round_trips(spark, small_dir):
    texts = dict(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result = corpus_pipeline.run(spark, small_dir).collect()
    assert (
        len(texts) / 5
        < len(result)
        == len({texts[row.doc_id].lower() for row in result})
    )
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in result
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def make_stages(*conditions):
        def make_filter_stage(condition):
            return lambda spark, documents_df, data_dir: stage_calls.append(
                condition
            ) or documents_df.filter(condition)

        return list(
            zip(("first", "second"), map(make_filter_stage, conditions), strict=True)
        )

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages("doc_id % 2 = 0", failing_condition)
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages("doc_id % 2 = 0", "doc_id % 3 = 0")
    )
    result = collect_sorted_rows(corpus_pipeline.run(spark, small_dir, str(tmp_path)))

    assert stage_calls == ["doc_id % 2 = 0", failing_condition, "doc_id % 3 = 0"]
    assert result == collect_sorted_rows(
        read_corpus(spark, small_dir, "documents").filter("doc_id % 6 = 0")
    )
    assert json.loads((tmp_path / "second.json").read_text())["rows"] == len(result) > 0
    with pytest.raises(ValueError, match="use a new folder"):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
