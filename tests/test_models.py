"""Classifiers are judged on held-out comments, and their parts against plain arithmetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from phrasemill.concurrency import map_concurrently
from phrasemill.functions.labels import TARGETS, TASKS
from phrasemill.models import logistic
from phrasemill.models.logistic import Recipe, TextModels
from phrasemill.models.validation import (
    CrossValidation,
    area_under_roc,
    calibration_table,
    threshold_curve,
)
from phrasemill.operators.counting import count_terms
from phrasemill.plans import classifiers, phrases, scoring, streams
from phrasemill.plans.documents import fit_vocabulary
from phrasemill.plans.shared_sql import (
    LATEST_COMMENTS,
    LATEST_TITLES,
    RATED_COMMENTS,
    SUBMISSION_ID,
    UTC_DAY,
)
from phrasemill.plans.vocabularies_sql import BINARY_TRAINING_SET
from phrasemill.sources.archive import Archive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    sql_rows,
    create_df,
)

EXAMPLES_SCHEMA = "id string, label int, terms array<string>"


def auc(labels, scores):
    """The share of all pairs of a true and a false example that are in the right order; ties count half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


@pytest.mark.parametrize(
    "query", [classifiers.positive_classifier, classifiers.negative_classifier]
)
@pytest.mark.parametrize(
    ("folder", "least_auc"), [("tables", 0.70), ("large_tables", 0.80)]
)
def test_held_out_examples_are_ranked_well(spark, request, query, folder, least_auc):
    tables = request.getfixturevalue(folder)
    result = query(spark, tables)
    task = result.columns[1]
    scored = result.toPandas()
    assert_same_rows(
        result.select("id", task),
        sql_rows(f"SELECT id, {task} FROM {RATED_COMMENTS}", tables),
    )
    assert auc(scored[task], scored.probability) >= least_auc
    assert scored.probability.between(0, 1).all()
    assert scored.groupby("id").fold.nunique().max() == 1
    assert (
        scored.fold.value_counts(normalize=True)
        .reindex(range(5))
        .between(0.15, 0.25)
        .all()
    )


@pytest.mark.parametrize(
    ("folder", "margin"), [("tables", 0.03), ("large_tables", 0.10)]
)
def test_three_classes_beat_the_commonest_one(spark, request, folder, margin):
    predictions = classifiers.three_target_classifiers(
        spark, request.getfixturevalue(folder)
    )
    targets = predictions.toPandas().groupby("label_name")
    assert len(targets) == 3
    for _, rows in targets:
        assert set(rows.label_value) == {-1, 0, 1} >= set(rows.predicted)
        commonest_share = rows.label_value.value_counts(normalize=True).max()
        assert (rows.predicted == rows.label_value).mean() >= commonest_share + margin


def test_a_fold_is_unknown_to_its_model_and_vocabulary(spark):
    # Each comment gives its label away, but only through a term of its own.
    rows = [(f"c{no}", no % 2, [f"only_in_{no}"]) for no in range(40)] * 6
    validation = CrossValidation(create_df(spark, rows, EXAMPLES_SCHEMA), folds=2)
    scored = validation.held_out_probabilities([Recipe("label")])
    assert scored.count() == len(rows)
    assert scored.select("fold", "probabilities").distinct().count() == 2
    assert len(validation.final_models([Recipe("label")]).vocabulary.terms) == 40


def test_the_lexicon_is_at_the_minimum_of_its_objective(spark, tables):
    examples = [
        (["(intercept)", *row[1].split()], row[3:])
        for row in sql_rows(BINARY_TRAINING_SET, tables)
    ]
    lexicon = collect_sorted(classifiers.logistic_term_weights(spark, tables))
    for place, task in enumerate(TASKS):
        weights = {term: weight for name, term, _, weight in lexicon if name == task}
        slopes = {term: 0.01 * weight for term, weight in weights.items()} | {
            "(intercept)": 0.0
        }
        for terms, labels in examples:
            error = (
                1 / (1 + np.exp(-sum(weights[term] for term in terms))) - labels[place]
            )
            for term in terms:
                slopes[term] += error / len(examples)
        assert max(map(abs, slopes.values())) < 1e-5
    holders = Counter(term for terms, _ in examples for term in terms)
    assert {term: documents for _, term, documents, _ in lexicon} == holders


def test_a_fit_that_has_not_converged_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    examples = create_df(
        spark,
        [(f"c{no}", no % 2, [f"w{no % 4}", f"v{no % 3}"]) for no in range(40)],
        EXAMPLES_SCHEMA,
    )
    with pytest.raises(RuntimeError, match="not converged"):
        CrossValidation(examples, folds=2).held_out_probabilities([Recipe("label")])


def test_tuning_chooses_and_saves_the_better_recipe(spark, tmp_path):
    # The label shows only in how often a term occurs, so presence vectors can't learn it.
    examples = create_df(
        spark,
        [(f"c{no}", no % 2, ["very"] * (1 + no % 2)) for no in range(80)],
        EXAMPLES_SCHEMA,
    )
    recipes = [
        Recipe("label"),
        Recipe("label", binary=False),
        Recipe("label", binary=False, inverse_penalty=10),
    ]
    assert collect_sorted(
        classifiers.tune_hyperparameters(examples, recipes, str(tmp_path))
    ) == [
        ("label", "binary", 100, 80, 0.5, False),
        ("label", "count", 10, 80, 1.0, True),
        ("label", "count", 100, 80, 1.0, False),
    ]
    assert [
        saved.recipe for saved in TextModels.load(spark, str(tmp_path)).classifiers
    ] == recipes[2:]


@pytest.mark.parametrize(
    ("folder", "least_auc"), [("tables", 0.75), ("large_tables", 0.84)]
)
def test_the_chosen_setting_is_the_best_of_its_task(spark, request, folder, least_auc):
    report = classifiers.classifier_tuning(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (
        len(report.drop_duplicates(["task", "vector_kind", "inverse_penalty"]))
        == len(report)
        == 12
    )
    for _, settings in report.groupby("task"):
        (chosen,) = settings.mean_auc[settings.chosen]
        assert chosen == settings.mean_auc.max() >= least_auc


@pytest.mark.parametrize(
    ("labels", "terms", "expected"),
    [
        ([], ["a"], [1 / 3, 1 / 3, 1 / 3]),
        ([1] * 7 + [None], ["a"], [0.1, 0.8, 0.1]),
        ([0, 1, 2, 2], [], [0.25, 0.25, 0.5]),
        ([0, 0, 0, 1] * 2, ["a"], [21 / 31, 7 / 31, 3 / 31]),
    ],
    ids=["no examples", "one class", "no terms", "a missing class"],
)
def test_with_nothing_to_learn_the_class_shares_are_predicted(
    spark, tmp_path, labels, terms, expected
):
    examples = create_df(
        spark, [("c", label, terms) for label in labels], EXAMPLES_SCHEMA
    )
    TextModels.fit(
        examples, fit_vocabulary(count_terms(examples)), [Recipe("label", classes=3)]
    ).save(str(tmp_path))
    scored = TextModels.load(spark, str(tmp_path)).with_probabilities(
        create_df(spark, [("new", 0, ["a"])], EXAMPLES_SCHEMA)
    )
    assert scored.first().probabilities == [pytest.approx(expected, abs=0.001)]


def test_fresh_models_score_in_a_session_that_has_observed_metrics(spark, odd_tables):
    # After this the session can't be serialized, and neither can a Spark ML model with its training summary.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        len(collect_sorted(scoring.predicted_sentiment_by_flair(spark, odd_tables)))
        == 5
    )


def test_area_under_roc_counts_every_pair(spark):
    chance = random.Random(6)
    levels = [0.0, 0.3, 0.30001, 0.30002, 0.7, 1.0]
    rows = [
        (group, chance.randrange(2), chance.choice([*levels, chance.random()]))
        for group in "ab" * 200
    ]
    scores = create_df(
        spark,
        [*rows, ("one class", 1, 0.5)],
        "name string, label int, probability double",
    )
    expected = [
        (group, float(auc(*zip(*(row[1:] for row in rows if row[0] == group)))))
        for group in "ab"
    ]
    assert_same_rows(area_under_roc(scores, ["name"]), [*expected, ("one class", None)])


def test_the_threshold_curve_is_exact_at_every_cut_off(spark):
    on_and_beside = [
        np.nextafter(percent / 100, toward)
        for percent in range(101)
        for toward in (0, percent / 100, 1)
    ]
    rows = [
        ("a", no % 2, float(probability))
        for no, probability in enumerate(on_and_beside)
    ]

    def flagged(task, label, percent):
        return sum(row[:2] == (task, label) and row[2] >= percent / 100 for row in rows)

    assert_same_rows(
        threshold_curve(
            create_df(spark, rows, "task string, label int, probability double"),
            ["a", "none"],
        ),
        [
            (
                task,
                percent,
                *(
                    flagged(task, label, cut)
                    for cut in (0, percent)
                    for label in (1, 0)
                ),
            )
            for task in ("a", "none")
            for percent in range(101)
        ],
    )


@pytest.mark.parametrize(
    ("folder", "least_gap"), [("tables", 0.25), ("large_tables", 0.40)]
)
def test_some_cut_off_separates_the_held_out_classes(spark, request, folder, least_gap):
    curve = classifiers.classifier_threshold_curve(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    gaps = curve.true_flags / curve.actual_true - curve.false_flags / curve.actual_false
    assert len(curve) == 202
    assert (gaps.groupby(curve.task).max() >= least_gap).all()


def test_calibration_bands_include_their_lower_edge_and_the_last_also_one(spark):
    rows = [
        ("a", 0, 0.0),
        ("a", 1, 0.05),
        ("a", 0, 0.1),
        ("a", 1, 0.9),
        ("a", 1, 1.0),
        ("b", 0, 0.95),
    ]
    assert_same_rows(
        calibration_table(
            create_df(spark, rows, "task string, label int, probability double")
        ),
        [
            ("a", 0, 2, 0.025, 0.5),
            ("a", 10, 1, 0.1, 0.0),
            ("a", 90, 2, 0.95, 1.0),
            ("b", 90, 1, 0.95, 0.0),
        ],
    )


def test_held_out_probabilities_are_near_the_actual_shares(spark, tables):
    bands = classifiers.classifier_calibration(spark, tables).toPandas()
    assert [(bands.examples.sum(),)] == sql_rows(
        f"SELECT 2 * count(*) FROM {RATED_COMMENTS}", tables
    )
    assert (
        np.average(
            abs(bands.mean_probability - bands.actual_share), weights=bands.examples
        )
        < 0.1
    )


@pytest.fixture(scope="module")
def scores(spark, tables, tmp_path_factory):
    """The stored scores of the sample corpus, and an SQL table of them."""
    output = tmp_path_factory.mktemp("scores")
    return (
        scoring.run_scoring(spark, tables, str(output)),
        f"read_parquet('{output}/scores/*/*.parquet')",
    )


def test_corpus_scores_rank_the_rated_and_match_their_shares(tables, scores):
    scored = scores[0].toPandas().set_index("id")
    ratings = sql_rows(
        f"SELECT id, labeldjt FROM comment_labels JOIN {LATEST_COMMENTS} ON id = input_id",
        tables,
    )
    rated = pd.DataFrame(ratings, columns=["id", "label"])
    assert sorted(scored.index) == sorted(
        name for (name,) in sql_rows(f"SELECT id FROM {LATEST_COMMENTS}", tables)
    )
    for column, label in (("p_positive", 1), ("p_negative", -1)):
        assert auc(rated.label == label, scored[column][rated.id]) >= 0.80
        assert scored[column].drop(rated.id).mean() == pytest.approx(
            (rated.label == label).mean(), abs=0.08
        )


@pytest.mark.parametrize(
    ("query", "group", "titles"),
    [
        (scoring.predicted_sentiment_by_day, f"{UTC_DAY} AS utc_day", ""),
        (scoring.predicted_sentiment_by_flair, "author_flair_text", ""),
        (
            scoring.predicted_sentiment_by_submission,
            "submission_id, title",
            f"JOIN {LATEST_TITLES} ON submission_id = {SUBMISSION_ID}",
        ),
    ],
    ids=["day", "flair", "submission"],
)
def test_group_means_are_those_of_the_stored_scores(
    spark, tables, scores, query, group, titles
):
    statement = f"""
        SELECT {group}, count(*) AS comment_count, avg(p_positive) AS mean_positive, avg(p_negative) AS mean_negative
        FROM {LATEST_COMMENTS} JOIN {scores[1]} USING (id) {titles} GROUP BY ALL"""
    assert_matches_sql(query(spark, tables), statement, tables, tolerance=1e-4)


def test_vote_bands_have_the_means_of_the_stored_scores(spark, tables, scores):
    statement = f"""
        SELECT score_kind,
               CASE WHEN votes IS NULL THEN 'unknown' WHEN votes < 0 THEN 'negative' WHEN votes = 0 THEN '0'
                    ELSE ['1-9', '10-99', '100-999', '1000+'][least(length(votes::TEXT), 4)] END AS score_band,
               count(*) AS comment_count, avg(p_positive) AS mean_positive, avg(p_negative) AS mean_negative
        FROM (SELECT *, unnest(['comment', 'submission']) AS score_kind, unnest([score, thread_score]) AS votes
              FROM {LATEST_COMMENTS} JOIN {scores[1]} USING (id)
              LEFT JOIN (SELECT id AS thread, arg_max_null(score, retrieved_on) AS thread_score
                         FROM forum_submissions GROUP BY id) ON thread = {SUBMISSION_ID})
        GROUP BY ALL"""
    assert_matches_sql(
        scoring.predicted_sentiment_by_score(spark, tables),
        statement,
        tables,
        tolerance=1e-4,
    )


@pytest.mark.parametrize(
    ("query", "group"),
    [
        (scoring.predicted_sentiment_by_day, UTC_DAY),
        (scoring.predicted_sentiment_by_flair, "author_flair_text"),
        (scoring.predicted_sentiment_by_submission, SUBMISSION_ID),
    ],
    ids=["day", "flair", "submission"],
)
def test_group_means_follow_the_ratings(spark, large_tables, query, group):
    statement = f"""
        SELECT {group}, avg((labeldjt IS NOT DISTINCT FROM 1)::INT), avg((labeldjt IS NOT DISTINCT FROM -1)::INT)
        FROM {LATEST_COMMENTS} JOIN comment_labels ON id = input_id GROUP BY ALL HAVING count(*) >= 30"""
    predicted = {row[0]: row[-2:] for row in collect_sorted(query(spark, large_tables))}
    rated = sql_rows(statement, large_tables)
    groups = np.array(
        [(*shares, *predicted[key]) for key, *shares in rated if key in predicted]
    )
    assert len(groups) >= 10
    assert (np.corrcoef(groups.T).diagonal(2) >= 0.5).all()


def test_streamed_scores_agree_with_the_stored_ones(spark, tables, scores):
    streamed = streams.stream_score_comments(spark, tables).toPandas()
    assert [(len(streamed),)] == sql_rows("SELECT count(*) FROM forum_comments", tables)
    latest = (
        streamed.sort_values("retrieved_on")
        .drop_duplicates("id", keep="last")
        .drop(columns="retrieved_on")
    )
    assert_same_rows(scores[0], latest.itertuples(index=False), tolerance=1e-4)


def test_planted_topics_are_found_and_every_comment_with_a_known_term_has_one(
    spark, tmp_path
):
    chance = random.Random(1)
    themes = ("sport", "food", "space")
    rows = [
        (
            f"{theme} {no}",
            f"t3_{no % 90}",
            ", ".join(["the", *(f"{theme}{chance.randrange(60)}" for _ in range(8))]),
            1,
        )
        for no, theme in enumerate(themes * 900)
    ]
    rows += [
        ("plain 0", "t3_0", "The", 1),
        ("silent 0", "t3_0", "unheard", 2),
        ("silent 0", "t3_0", "the", 1),
    ]
    comments = create_df(
        spark, rows, "id string, link_id string, body string, retrieved_on bigint"
    )
    comments.write.parquet(Archive(spark, str(tmp_path)).path("forum_comments"))
    leaders = defaultdict(Counter)
    for name, _, _, leading_terms in collect_sorted(
        phrases.comment_topics(spark, str(tmp_path))
    ):
        leaders[name.split()[0]].update(
            term.rstrip("0123456789") for term in (leading_terms or "").split()
        )
    assert all(
        leaders[theme][theme] >= 0.95 * leaders[theme].total() > 0 for theme in themes
    )
    assert leaders["plain"] and not leaders["silent"]


def test_odd_and_empty_tables_give_whole_results(spark, odd_tables, empty_tables):
    usable_labels = " + ".join(
        f"coalesce(abs({name}) <= 1, false)::INT" for name in TARGETS
    )
    expected_rows = {
        classifiers.positive_classifier: f"count(*) FROM {RATED_COMMENTS}",
        classifiers.three_target_classifiers: f"coalesce(sum({usable_labels}), 0) FROM {RATED_COMMENTS}",
        scoring.score_comments: "count(DISTINCT id) FROM forum_comments",
        phrases.comment_topics: "count(DISTINCT id) FROM forum_comments",
    }
    cases = [
        (query, count, folder)
        for query, count in expected_rows.items()
        for folder in (odd_tables, empty_tables)
    ]
    cases.append((classifiers.classifier_tuning, "12", empty_tables))
    cases.append((classifiers.logistic_term_weights, "0", empty_tables))

    def check(case):
        query, count, folder = case
        assert [(len(collect_sorted(query(spark, folder))),)] == sql_rows(
            f"SELECT {count}", folder
        ), query.__name__

    map_concurrently(spark, check, cases)
