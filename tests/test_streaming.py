"""Tests that streaming jobs restarted after a mid-batch failure match the equivalent batch SQL query."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from phrasemill.operators import skew
from phrasemill.plans import streams_sql
from phrasemill.plans.classifiers import fit_sentiment_models
from phrasemill.plans.documents import rated_vocabulary
from phrasemill.plans.streams import run_stream_sanitize
from phrasemill.sources.archive import SCHEMAS, Archive
from phrasemill.streaming.arrivals import read_parquet_stream, replay
from phrasemill.streaming.enrichment import (
    AttachTitles,
    Featurize,
    SanitizeDumps,
    ScoreComments,
)
from phrasemill.streaming.stateful import (
    DailyTopBigrams,
    LatestComments,
    JoinRatings,
    RunningVocabulary,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    create_df,
    list_versions,
    write_lines,
)

COMMENTS_DATASET = "forum_comments"


@pytest.fixture
def run_with_a_crash(odd_tables, tmp_path):
    """Run a job on half of the rows, delete its checkpoint commits, and restart it with the other half.

    Input is out of order: the latest fetches of many comments arrive first, and either side of a join may arrive first.
    """

    def stream_half(spark, table, half_index):
        arrow_table = pq.read_table(f"{odd_tables}/{table}.parquet")
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(list(range(1 - half_index, len(arrow_table), 2))),
            input_dir / f"{half_index}.parquet",
        )
        return read_parquet_stream(
            spark, str(input_dir), SCHEMAS[table], files_per_batch=1
        )

    def run(job, *tables):
        job.run(*(stream_half(job.spark, table, 0) for table in tables))
        for commit_file in Path(job.folder, "checkpoint", "commits").iterdir():
            commit_file.unlink()
        restarted_job = type(job)(job.spark, job.folder)
        restarted_job.run(*(stream_half(job.spark, table, 1) for table in tables))
        return restarted_job

    return run


def test_sanitize_dumps(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(SanitizeDumps(spark, f"{tmp_path}/job"), "comment_lines")
    assert_matches_sql(
        job.result().drop("file_name"), streams_sql.STREAM_SANITIZE_DUMP, odd_tables
    )
    rejected_df = (
        Archive(spark, odd_tables)
        .table("comment_lines")
        .join(job.result(), "line_id", "left_anti")
    )
    assert (
        collect_sorted(job.quarantine().drop("status"))
        == collect_sorted(rejected_df)
        != []
    )


def test_attach_titles(spark, odd_tables, tmp_path, run_with_a_crash):
    archive = Archive(spark, odd_tables)
    job = run_with_a_crash(
        AttachTitles(spark, f"{tmp_path}/job", archive.latest_titles()),
        COMMENTS_DATASET,
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_COMMENT_TITLES, odd_tables)
    assert (
        0 < job.unmatched().count() == archive.comments().count() - job.result().count()
    )


def test_join_ratings(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(
        JoinRatings(spark, f"{tmp_path}/job"), "comment_labels", COMMENTS_DATASET
    )
    assert_matches_sql(
        job.result(), streams_sql.STREAM_RATINGS_MEET_COMMENTS, odd_tables
    )


def test_join_splits_keys_that_become_skewed_on_either_side(
    shuffling_spark, tmp_path, monkeypatch
):
    spark = shuffling_spark
    split_keys = set()
    original_join = skew.join_in_slices

    def join_spy(left, right, key, hot_keys, how):
        split_keys.update(row.hot_key for row in hot_keys.collect())
        return original_join(left, right, key, hot_keys, how)

    def stream_ids(table, column, ids):
        create_df(spark, zip(ids), f"{column} string").coalesce(1).write.parquet(
            f"{tmp_path}/{table}", "append"
        )
        return read_parquet_stream(
            spark, f"{tmp_path}/{table}", SCHEMAS[table], files_per_batch=1
        )

    monkeypatch.setattr(skew, "join_in_slices", join_spy)
    job = JoinRatings(spark, f"{tmp_path}/job")
    initial_batch = (["fetched often"], ["rated often"])
    skewed_batch = (["rated often"] * 60_000, ["fetched often"] * 70_000)
    for rated_ids, fetched_ids in (initial_batch, skewed_batch):
        assert not split_keys
        query = job.start(
            stream_ids("comment_labels", "input_id", rated_ids),
            stream_ids(COMMENTS_DATASET, "id", fetched_ids),
            availableNow=True,
        )
        query.awaitTermination()
    assert split_keys == {"fetched often", "rated often"}
    assert collect_sorted(job.result().groupBy("id").count()) == [
        ("fetched often", 70_000),
        ("rated often", 60_000),
    ]
    assert query.lastProgress.stateOperators == []


def test_latest_comments(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(LatestComments(spark, f"{tmp_path}/job"), COMMENTS_DATASET)
    assert_matches_sql(job.result(), streams_sql.STREAM_LATEST_COMMENTS, odd_tables)


def test_running_vocabulary(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(
        RunningVocabulary(spark, f"{tmp_path}/job"), COMMENTS_DATASET
    )
    assert_matches_sql(
        job.vocabulary().entries.drop("term_index"),
        streams_sql.STREAM_VOCABULARY,
        odd_tables,
    )


@pytest.mark.parametrize(
    ("job_type", "store"), [(LatestComments, "rows"), (RunningVocabulary, "counts")]
)
def test_long_running_job_compacts_and_deletes_old_layers(
    spark, odd_tables, tmp_path, job_type, store
):
    Archive(spark, odd_tables).comments().repartition(9).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = job_type(spark, f"{tmp_path}/job")
    result_df = job.run(
        read_parquet_stream(
            spark, f"{tmp_path}/inbox", SCHEMAS[COMMENTS_DATASET], files_per_batch=1
        )
    )
    assert "v000001" not in list_versions(tmp_path / "job" / store)
    if job_type is LatestComments:
        assert_matches_sql(result_df, streams_sql.STREAM_LATEST_COMMENTS, odd_tables)
    else:
        assert_matches_sql(
            result_df.filter("documents >= 5"),
            streams_sql.STREAM_VOCABULARY,
            odd_tables,
        )


def test_daily_top_bigrams(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(DailyTopBigrams(spark, f"{tmp_path}/job"), COMMENTS_DATASET)
    assert_matches_sql(job.result(), streams_sql.STREAM_DAILY_TOP_BIGRAMS, odd_tables)


def test_featurize(spark, odd_tables, tmp_path, run_with_a_crash):
    job = run_with_a_crash(
        Featurize(
            spark, f"{tmp_path}/job", rated_vocabulary(Archive(spark, odd_tables))
        ),
        COMMENTS_DATASET,
    )
    decoded_df = job.vocabulary.spell_out(job.result()).select(
        "id", "retrieved_on", "features"
    )
    assert_matches_sql(
        decoded_df,
        f"SELECT * EXCLUDE (unknown_count) FROM ({streams_sql.STREAM_FEATURIZE})",
        odd_tables,
    )


def test_score_comments(spark, odd_tables, tmp_path, run_with_a_crash):
    archive = Archive(spark, odd_tables)
    models = fit_sentiment_models(archive)
    job = run_with_a_crash(
        ScoreComments(spark, f"{tmp_path}/job", models), COMMENTS_DATASET
    )
    assert_same_rows(
        job.result(),
        collect_sorted(
            models.with_scores(archive.bodies("id", "retrieved_on")).drop("body")
        ),
    )


def test_uses_rocksdb_state_store_and_restores_session_conf(
    spark, odd_tables, tmp_path
):
    comments_stream = replay(
        Archive(spark, odd_tables), COMMENTS_DATASET, "created_utc", "body"
    )
    query = DailyTopBigrams(spark, str(tmp_path)).start(
        comments_stream, availableNow=True
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_new_dump_files_are_sanitized_exactly_once(spark, tmp_path):
    for name in ("first.json", "second.json.bz2"):
        write_lines(
            tmp_path / "inbox" / name, ["", f'{{"id":"{name}","body":"Hi there"}}', ""]
        )
        sanitized_df = run_stream_sanitize(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/job"
        )
    source_matched_df = sanitized_df.filter("endswith(file_name, id)").select(
        "id", "line_id", "bigrams"
    )
    assert collect_sorted(source_matched_df) == [
        ("first.json", 2, "hi_there"),
        ("second.json.bz2", 2, "hi_there"),
    ]


@pytest.mark.parametrize("files_per_core", [0, 4], ids=["copied", "in place"])
def test_replay_produces_multiple_micro_batches(spark, tmp_path, files_per_core):
    archive = Archive(spark, str(tmp_path))
    ratings_df = spark.range(2_000).selectExpr("string(id) AS input_id")
    num_files = files_per_core * spark.sparkContext.defaultParallelism + 1
    ratings_df.repartition(num_files).write.parquet(archive.path("comment_labels"))
    writer = (
        replay(archive, "comment_labels", "input_id")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == 2_000
