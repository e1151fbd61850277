"""Test model retraining and publishing. All posts and ratings are synthetic."""

import json

from phrasemill.plans.ingest_sql import INGEST_LABELED_COMMENTS
from phrasemill.plans.refresh import (
    HELD_OUT_SECONDS,
    load_published,
    model_refresh,
    run_dump_scoring,
    run_refresh,
)
from phrasemill.plans.shared_sql import RATED_COMMENTS
from phrasemill.sources.archive import Archive
from tests.support import (
    collect_sorted,
    sql_rows,
    stopped_before_completing,
    create_df,
    write_lines,
)


def test_refresh_reports_example_counts_and_publishes_lowest_loss_model(spark, tables):
    ((old_count, new_count, held_out_count),) = sql_rows(
        f"""WITH new AS MATERIALIZED ({INGEST_LABELED_COMMENTS}), old AS MATERIALIZED {RATED_COMMENTS}
        SELECT (SELECT count(*) FROM old), count(*), count(*) FILTER (id NOT IN (SELECT id FROM old) AND id IN (
            SELECT id FROM new WHERE created_utc::BIGINT > (SELECT max(created_utc::BIGINT) FROM new) - 604800))
        FROM new""",
        tables,
    )
    for _, metrics in (
        model_refresh(spark, tables).toPandas().set_index("model_name").groupby("task")
    ):
        assert metrics.training_examples.to_dict() == {
            "current": old_count,
            "candidate": old_count + new_count - held_out_count,
        }
        assert list(metrics.test_examples) == [held_out_count] * 2
        assert list(metrics.log_loss[metrics.published]) == [metrics.log_loss.min()]
        assert metrics.log_loss.between(0.1, 0.69).all()


def test_refresh_keeps_current_models_without_examples(spark, empty_tables):
    assert collect_sorted(model_refresh(spark, empty_tables)) == [
        (task, name, 0, 0, 0, None, name == "current")
        for task in ("negative", "positive")
        for name in ("candidate", "current")
    ]


def test_published_models_score_new_comments_and_survive_interrupted_refresh(
    spark, tmp_path
):
    archive = Archive(spark, f"{tmp_path}/archive")
    labels = {"good": 1, "bad": -1, "splendid": 1, "awful": -1}
    old_rows = [
        (f"old{i}", word, labels[word]) for i, word in enumerate(["good", "bad"] * 6)
    ]
    rated = create_df(spark, old_rows, "id string, body string, labeldjt int")
    rated.write.parquet(archive.path("forum_comments"))
    rated.withColumnRenamed("id", "input_id").write.parquet(
        archive.path("comment_labels")
    )

    # Only the last four rows fall within the one-week holdout window, and one of them is already in the archive.
    new_rows = [
        (f"new{i}", word, i // 12) for i, word in enumerate(["splendid", "awful"] * 7)
    ]
    new_rows += [("latest", "splendid", HELD_OUT_SECONDS), ("old0", "good", 5)]
    delivery = tmp_path / "delivery"
    comments = (
        json.dumps(
            {
                "id": comment_id,
                "body": word,
                "created_utc": created_utc,
                "link_id": "t3_s",
            }
        )
        for comment_id, word, created_utc in new_rows
    )
    write_lines(delivery / "comments" / "may.json", comments)
    write_lines(
        delivery / "ratings" / "may.csv",
        [f"{comment_id},0,0,{labels[word]}" for comment_id, word, _ in new_rows],
    )
    write_lines(delivery / "submissions" / "may.json", ['{"id":"s"}'])

    def refresh():
        return run_refresh(spark, str(delivery), f"{tmp_path}/models", archive.folder)

    published_df = refresh().where("published").drop("task", "log_loss", "published")
    assert collect_sorted(published_df) == [("candidate", 25, 4, 3)] * 2
    scores = run_dump_scoring(
        spark, f"{delivery}/comments", f"{tmp_path}/scores", f"{tmp_path}/models"
    )
    assert collect_sorted(
        scores.where("id = 'latest'").selectExpr("p_positive > 0.8", "p_negative < 0.2")
    ) == [(True, True)]

    write_lines(delivery / "ratings" / "may.csv", [])
    with stopped_before_completing(
        tmp_path / "models" / "published" / "v000002" / "negative"
    ):
        refresh()
    assert [
        len(model.vocabulary.terms)
        for model in load_published(spark, f"{tmp_path}/models").values()
    ] == [4, 4]
