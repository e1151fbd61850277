"""End-to-end tests for the batch jobs, including crash recovery and reruns. Posts and malformed lines are synthetic."""

import csv
import json
import shutil
from collections import Counter

import pytest

from phrasemill import cli
from phrasemill.models.logistic import TextModels
from phrasemill.operators.comment_stores import CleanedStore, CommentStore, MonthlyStore
from phrasemill.operators.tokenize import with_terms
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.plans.features import run_dumps_to_features, sql_token_projection
from phrasemill.plans.ingest_sql import ARCHIVE_JOINED_EXPORT
from phrasemill.plans.stores_sql import CLEANED_STORE_BACKFILL
from phrasemill.sources.archive import Archive
from phrasemill.sources.csv_files import read_csv_export
from phrasemill.sources.delivery import JOINED, LoadResult
from phrasemill.storage.tables import KeyedTable, Table
from phrasemill.streaming.enrichment import ScoreComments
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    stopped_before_completing,
    create_df,
    list_versions,
    write_lines,
)

BODIES = {f"c{i}": f'Good, "good" news\nnumber {i}' for i in range(6)} | {
    "empty": "",
    "s1": "Same id",
}


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    comments = [
        json.dumps(
            {
                "id": comment_id,
                "body": body,
                "link_id": "t3_s1",
                "created_utc": 17,
                "retrieved_on": 150,
            }
        )
        for comment_id, body in BODIES.items()
    ]
    ratings = [
        f'"{comment_id}",0,-99,{i % 3 - 1}' for i, comment_id in enumerate(BODIES)
    ]
    write_lines(delivery_dir / "comments" / "may.json.bz2", [*comments, '{"id":"cut'])
    write_lines(
        delivery_dir / "submissions" / "may.json.bz2",
        ['{"id":"s1","title":"A title, at last"}', "{}"],
    )
    write_lines(
        delivery_dir / "ratings" / "may.csv",
        ["Input_id,labeldem,labelgop,labeldjt", *ratings, "gone,1,1,1"],
    )
    return delivery_dir


def read_exported_records(export_dir):
    (path,) = export_dir.glob("v*/*.csv")
    with path.open(newline="") as file:
        return list(csv.reader(file))


def test_ingests_builds_features_and_featurizes_new_dump(
    spark, run, delivery, tmp_path, caplog, capsys
):
    run("ingest", delivery, tmp_path / "ingest")
    header, *records = read_exported_records(tmp_path / "ingest" / "rated_csv")
    assert header == ["Input_id", *JOINED.schema.names[1:]]
    assert {record[0]: record[1] for record in records} == BODIES
    assert "submission_id: string" in caplog.text
    quarantine_df = LoadResult.read(spark, f"{tmp_path}/ingest/comments").quarantine()
    assert collect_sorted(quarantine_df.select("status", "line")) == [
        ("malformed", '{"id":"cut')
    ]

    run(
        "features",
        tmp_path / "ingest" / "rated_csv",
        tmp_path / "job",
        "--preview",
        "--max-size",
        3,
    )
    preview = capsys.readouterr().out
    assert "author_flair_text" in preview and "vector" in preview
    assert Vocabulary.load(spark, f"{tmp_path}/job/vocabulary").terms == [
        "good",
        "good_news",
        "good_news_number",
    ]
    features = {
        row.id: row for row in Table(spark, f"{tmp_path}/job/features").read().collect()
    }
    assert features["c0"].tokens == by_hand.tokens(BODIES["c0"])
    assert (
        list(features["c0"].vector),
        features["c0"].positive,
        features["c0"].negative,
    ) == ([2, 1, 1], False, True)
    assert (features["empty"].tokens, list(features["empty"].vector)) == ([], [0, 0, 0])

    run(
        "featurize",
        delivery / "comments",
        tmp_path / "new",
        "--vocabulary",
        tmp_path / "job" / "vocabulary",
    )
    vectors_df = LoadResult.read(spark, f"{tmp_path}/new").accepted()
    assert {row.id: row.vector for row in vectors_df.collect()} == {
        comment_id: row.vector for comment_id, row in features.items()
    }


def test_ingest_rerun_overwrites_feature_job_input(spark, run, delivery, tmp_path):
    run("ingest", delivery, tmp_path / "ingest")
    run("ingest", delivery, tmp_path / "ingest")
    run("features", tmp_path / "ingest" / "rated_csv", tmp_path / "job")
    assert Table(spark, f"{tmp_path}/job/features").read().count() == len(BODIES)


def test_ingest_joins_on_same_id(run, delivery, tmp_path):
    run("ingest", delivery, tmp_path, "--same-id")
    header, record = read_exported_records(tmp_path / "rated_csv")
    assert {"Input_id": "s1", "submission_id": "s1", "body": "Same id"}.items() <= dict(
        zip(header, record)
    ).items()


def test_dumps_to_features_resumes_after_crash_in_each_stage(spark, delivery, tmp_path):
    def run_job(output):
        return sorted(
            run_dumps_to_features(
                spark, str(delivery), str(tmp_path / output)
            ).collect()
        )

    stages = ["comments", "rated_csv", "records", "vocabulary", "features"]
    for stage in stages:
        with stopped_before_completing(tmp_path / "broken" / stage):
            run_job("broken")
    assert run_job("broken") == run_job("broken") == run_job("unbroken")
    assert {len(list_versions(tmp_path / "broken" / stage)) for stage in stages} == {2}
    assert len(list_versions(tmp_path / "broken" / "ratings")) == 1


def test_dumps_to_features_recomputes_when_input_file_is_added(
    spark, delivery, tmp_path, caplog
):
    source = shutil.copytree(delivery, tmp_path / "source")
    assert run_dumps_to_features(spark, str(source), f"{tmp_path}/job").count() == len(
        BODIES
    )
    assert (
        "has a value for author_flair_text" in caplog.text
        and "for body" not in caplog.text
    )
    write_lines(source / "ratings" / "more.csv", ["c1,1,1,1", "c2,1,1,1"])
    with stopped_before_completing(tmp_path / "job" / "records"):
        run_dumps_to_features(spark, str(source), f"{tmp_path}/job")
    assert (
        run_dumps_to_features(spark, str(source), f"{tmp_path}/job").count()
        == len(BODIES) + 2
    )


def test_feature_job_quarantines_unclosed_quote_without_losing_valid_records(
    spark, run, tmp_path
):
    valid_records = [f'c{i},"two\nlines",1,1,1,17,t3_s,,c{i},title' for i in range(100)]
    write_lines(
        tmp_path / "in" / "joined.csv",
        [JOINED.header, 'c,"never closed,1,1,1,17,t3_s,,c,title', *valid_records],
    )
    run("features", tmp_path / "in", tmp_path / "job")
    assert Table(spark, f"{tmp_path}/job/features").read().count() == 100
    quarantine_df = LoadResult.read(spark, f"{tmp_path}/job/records").quarantine()
    assert collect_sorted(quarantine_df.select("line_id", "status")) == [
        (1, "header"),
        (2, "malformed"),
    ]


def test_check_fields_warns_about_missing_fields(
    spark, run, delivery, tmp_path, caplog
):
    run("check-fields", delivery, tmp_path)
    findings_df = (
        Table(spark, str(tmp_path))
        .read()
        .filter("finding != 'ok'")
        .select("field_name", "finding")
    )
    assert collect_sorted(findings_df) == [
        ("author_flair_text", "missing"),
        ("selftext", "missing"),
    ]
    assert "submissions: the field selftext is missing in 1 file(s)" in caplog.text


def test_query_artifacts_can_be_loaded_and_applied(spark, run, odd_tables, tmp_path):
    for name in ("count_vectors", "logistic_term_weights"):
        run("query", odd_tables, tmp_path / name, "--name", name)
    comments_df = Archive(spark, odd_tables).comments()
    vectorized_df = Vocabulary.load(spark, f"{tmp_path}/count_vectors").vectorize(
        with_terms(comments_df)
    )
    stored_df = Table(spark, f"{tmp_path}/count_vectors/vectors").read()
    assert Counter(vectorized_df.select(stored_df.columns).collect()) == Counter(
        stored_df.collect()
    )
    scored_df = TextModels.load(
        spark, f"{tmp_path}/logistic_term_weights/models"
    ).with_scores(comments_df)
    assert scored_df.select("p_positive").distinct().count() > 10


def test_sql_projection_drops_temp_view(spark, odd_tables):
    projected_df = sql_token_projection(spark, odd_tables)
    assert [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("joined")
    ] == []
    assert projected_df.count() > 0


def test_sanitizes_comment_and_submission_dumps(spark, run, delivery, tmp_path):
    run("sanitize-comments", delivery / "comments", tmp_path / "comments")
    cleaned_df = (
        LoadResult.read(spark, f"{tmp_path}/comments")
        .accepted()
        .drop("line_id", "file_name")
    )
    assert set(collect_sorted(cleaned_df)) == {
        (comment_id, body, *by_hand.record(body)) for comment_id, body in BODIES.items()
    }

    run("sanitize-submissions", delivery / "submissions", tmp_path / "submissions")
    load_result = LoadResult.read(spark, f"{tmp_path}/submissions")
    parsed = dict(collect_sorted(load_result.accepted().select("field_name", "parsed")))
    assert parsed == {"title": "a title , at last", "selftext": None}
    assert collect_sorted(load_result.quarantine().select("status", "line")) == [
        ("no_id", "{}")
    ]


def test_cli_load_and_query(spark, run, delivery, odd_tables, tmp_path, capsys):
    run(
        "load",
        delivery / "ratings",
        tmp_path / "ratings",
        "--kind",
        "ratings",
        "--show",
        5,
    )
    assert "header" in capsys.readouterr().out
    run("query", odd_tables, tmp_path / "flags", "--name", "label_flags")
    assert (
        Table(spark, f"{tmp_path}/flags").read().count()
        == 3 * Archive(spark, odd_tables).ratings().count()
    )
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "corpus_vocabulary" in capsys.readouterr().out


def test_stream_scoring_with_saved_models_matches_batch(
    spark, run, odd_tables, tmp_path
):
    comments_df = Archive(spark, odd_tables).comments()
    comments_df.write.parquet(f"{tmp_path}/inbox")
    run("score", odd_tables, tmp_path / "batch")
    run(
        "stream-score",
        tmp_path / "inbox",
        tmp_path / "stream",
        "--models",
        tmp_path / "batch" / "models",
    )
    streamed = collect_sorted(
        ScoreComments(spark, f"{tmp_path}/stream").result().drop("retrieved_on")
    )
    assert len(streamed) == comments_df.count()
    assert set(streamed) >= set(
        collect_sorted(Table(spark, f"{tmp_path}/batch/scores").read())
    )


def test_cli_export_and_backfill(spark, run, odd_tables, tmp_path):
    for redo_args in ([], ["--redo", "2024-01"]):
        run("export", odd_tables, tmp_path / "export")
        run("backfill", odd_tables, tmp_path / "months", *redo_args)
    assert_matches_sql(
        read_csv_export(spark, f"{tmp_path}/export", JOINED.schema),
        ARCHIVE_JOINED_EXPORT,
        odd_tables,
    )
    assert [path.name for path in (tmp_path / "months" / "v000002").glob("part=*")] == [
        "part=2024-01"
    ]


def test_merge_is_crash_safe_and_idempotent(spark, run, delivery, odd_tables, tmp_path):
    def run_merge():
        run("merge", delivery / "comments", tmp_path, "--archive", odd_tables)

    comment_store = CommentStore(spark, f"{tmp_path}/comments")
    cleaned_store = CleanedStore(spark, f"{tmp_path}/cleaned")
    comment_store.start(Archive(spark, odd_tables).comments())
    before = collect_sorted(comment_store.read())
    with stopped_before_completing(tmp_path / "comments"):
        run_merge()
    assert collect_sorted(comment_store.read()) == before

    run_merge()
    after = collect_sorted(comment_store.read()), collect_sorted(cleaned_store.read())
    outcomes = {comment_id: outcome for comment_id, *_, outcome in after[0]}
    assert [outcomes[comment_id] for comment_id in ("c0", "c1", "s1")] == [
        "kept",
        "updated",
        "inserted",
    ]
    run_merge()
    assert (
        collect_sorted(comment_store.read()),
        collect_sorted(cleaned_store.read()),
    ) == after


def test_merge_skips_cleaning_when_body_is_unchanged(spark, tmp_path):
    text_fields = "parsed string, unigrams string, bigrams string, trigrams string"
    stale_rows = [
        (comment_id, 1, "Old text", *["stale"] * 4, False)
        for comment_id in ("edited", "same")
    ]
    existing_df = create_df(
        spark,
        stale_rows,
        f"id string, retrieved_on bigint, body string, {text_fields}, recleaned boolean",
    )
    KeyedTable(spark, str(tmp_path), ["id"]).replace(existing_df)
    store = CleanedStore(spark, str(tmp_path))
    updates = [(1, "edited", 2, "New text"), (2, "same", 2, "Old text")]
    store.merge(
        create_df(
            spark,
            updates,
            "line_id bigint, id string, retrieved_on bigint, body string",
        )
    )
    merged_df = store.read().select("id", "retrieved_on", "parsed", "recleaned")
    assert collect_sorted(merged_df) == [
        ("edited", 2, "new text", True),
        ("same", 2, "stale", False),
    ]


def test_backfill_resumes_and_reprocesses_selected_months(spark, odd_tables, tmp_path):
    store = MonthlyStore(spark, str(tmp_path), rows_per_pass=60)
    comments_df = Archive(spark, odd_tables).comments()
    with stopped_before_completing(tmp_path / "v000002"):
        store.backfill(comments_df)
    completed_months = [month for month, *_ in collect_sorted(store.summary())]
    assert len(completed_months) > 1
    assert completed_months + store.backfill(comments_df) == [
        "1969-12",
        "1970-01",
        "2023-12",
        "2024-01",
        "2024-02",
        "2024-04",
    ]
    assert store.backfill(comments_df) == []

    files_before = set(store.read().inputFiles())
    assert store.backfill(comments_df, redo=["1969-12", "2024-04"]) == [
        "1969-12",
        "2024-04",
    ]
    replaced_files = files_before - set(store.read().inputFiles())
    assert {path.split("/")[-2] for path in replaced_files} == {
        "part=1969-12",
        "part=2024-04",
    }
    assert_matches_sql(store.summary(), CLEANED_STORE_BACKFILL, odd_tables)
