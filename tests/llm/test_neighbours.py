"""Test NN-descent against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from phrasemill.llm import neighbours
from phrasemill.llm.neighbours import near_duplicate_vectors
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, collect_sorted, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_finds_edges_with_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE", 100)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((900, 24))
    repeated_centres = [centres[:150].repeat(3, 0), centres[[150]].repeat(300, 0)]
    perturbed = [
        base + noise * rng.standard_normal(base.shape)
        for base, noise in zip(repeated_centres, (0.14, 0.03))
    ]
    vectors = np.vstack([centres, *perturbed])
    vectors = np.vstack([vectors, vectors[-310:-290], 3 * vectors[:5]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = np.array(
        list(
            reference_connected_components(
                range(len(normalized)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )

    embeddings = create_df(
        spark,
        zip(range(len(normalized)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    actual = (
        near_duplicate_vectors(embeddings, audit_size=300, label_column="label")
        .toPandas()
        .sort_values("vec_id")
    )
    expected_degrees = adjacency.sum(axis=1)
    assert expected_degrees.max() > neighbours.NEIGHBOURS * neighbours.GROWTH
    assert (actual.n_links <= expected_degrees).all()
    assert (actual.n_links == expected_degrees)[expected_degrees > 0].mean() >= 0.99
    assert (actual.component_id == components).mean() >= 0.995
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()
    assert actual.audited_recall.min() >= 0.99


def test_invalid_and_unmatched_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    isolated += [(None, [1.0, 0.0], 1), (20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    isolated += [(22, [1.0, 0.0], 2), (23, [1.0], 1)]
    connected = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (4, [1e-300, 0.0], 1),
    ]
    embeddings = create_df(
        spark,
        [(*row, "x") for row in isolated + connected],
        f"{EMBEDDINGS_SCHEMA}, key string",
    )
    assert_same_rows(
        near_duplicate_vectors(embeddings, label_column="label").drop("audited_recall"),
        [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated]
        + [(vec_id, 3, 2, vec_id == 2) for vec_id, *_ in connected],
    )


def test_recall_is_null_without_edges(spark):
    actual = near_duplicate_vectors(
        create_df(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(actual, [(1, 0, 1, True, None), (2, 0, 2, True, None)])
    assert dict(actual.dtypes)["audited_recall"] == "double"


def test_audit_sample_expands_until_it_includes_rare_edges(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_PASSES", 0)
    vectors = np.vstack([np.eye(39), 2 * np.eye(39)[[0]]])
    embeddings = create_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    with pytest.raises(RuntimeError, match="'recall': 0.0"):
        near_duplicate_vectors(embeddings, audit_size=5)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(near_duplicate_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA)))
        == []
    )


def test_raises_when_recall_is_below_target(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="'recall': 0.0"):
        near_duplicate_vectors(
            create_df(spark, [(1, [1.0], 0), (2, [2.0], 0)], EMBEDDINGS_SCHEMA)
        )
