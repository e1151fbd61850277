"""Test the corpus queries and the pipeline on the sample tables."""

import random
import zlib

import pytest

import corpus_pipeline
from phrasemill.llm import queries, queries_sql
from phrasemill.storage.scratch import materialize
from tests.support import assert_matches_sql, collect_sorted, sql_rows, create_df

INPUT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, n_words string"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["groups", "passages"],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


def test_rule_based_url_verdicts_match_reference_sql(spark, tables):
    rule_verdict_expr = "if(rule IS NULL, NULL, verdict) AS verdict"
    verdicts = queries.url_verdicts(spark, tables).selectExpr(
        "page_id", "host", "path", "rule", rule_verdict_expr
    )
    assert_matches_sql(verdicts, queries_sql.URL_RULE_VERDICTS, tables)


def test_predicts_languages_of_held_out_documents(spark, tables):
    languages = dict(sql_rows("SELECT doc_id, lang FROM documents", tables))
    rows = queries.language_mixtures(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in languages
    }
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_detects_licence_notices(spark, tables):
    docs_with_notices = (
        queries.licence_findings(spark, tables).filter("n_notices > 0").select("doc_id")
    )
    statement = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)ed under |all rights reserved')"
    assert_matches_sql(docs_with_notices, statement, tables)


def test_every_segmentation_decodes_to_its_text(spark, small_tables):
    summary = queries.best_segmentations(spark, small_tables).selectExpr(
        "count(DISTINCT doc_id)", "every(round_trip)"
    )
    assert collect_sorted(summary) == sql_rows(
        "SELECT count(*), true FROM documents", small_tables
    )


def test_each_pipeline_stage_produces_expected_rows(spark):
    rng = random.Random(13)
    first, second, third = (
        " ".join("".join(rng.choices("abcde", k=5)) for _ in range(100))
        for _ in range(3)
    )
    texts = [
        first,
        f"{first} abcde",
        f"{second}\n{first}",
        first[:359],
        third,
        "12 34",
        None,
        "",
    ]
    rows = [
        (i, text, "xx" if i else None, text and len(text), "own")
        for i, text in enumerate(texts)
        if text != ""
    ]
    docs, ids_by_stage = (
        create_df(spark, [*rows, rows[4], (7, "", None, None, None)], INPUT_SCHEMA),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_df(spark, [], INPUT_SCHEMA).dtypes
        stage_input, docs = docs, materialize(stage(spark, docs, ""), "stage")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[0, 1, 2, 3, 4, 4], [0, 2, 3, 4], [0, 2, 4], [0, 2, 4]]
    assert collect_sorted(stage_input) == [
        rows[0],
        (2, f"{second}\n", "xx", 600, "own"),
        rows[4],
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, [], INPUT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
