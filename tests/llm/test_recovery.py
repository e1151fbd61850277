"""Test that results are unchanged when completed tasks are recomputed, as happens after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import numpy as np
import pytest

from phrasemill.llm import queries
from phrasemill.llm.neighbours import near_duplicate_vectors
from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, collect_sorted, create_df


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the first map output of each new shuffle, once, as soon as that shuffle completes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    statuses = spark_env.mapOutputTracker().shuffleStatuses()
    server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return set(map(int, statuses.keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    processed_ids = set()
    stop_event = Event()

    def remove_map_outputs():
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - processed_ids:
                status = statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    if status.get().numAvailableMapOutputs():
                        status.get().removeMapOutput(0, server_id)
                    processed_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert processed_ids


@pytest.mark.parametrize(
    "query", [queries.jaccard_groups, queries.repeated_passages, queries.packed_pieces]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tables, query):
    expected = collect_sorted(query(spark, tables))
    with losing_shuffle_output(spark):
        assert collect_sorted(query(spark, tables)) == expected


def test_float32_vectors_keep_all_edges_after_shuffle_output_loss(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16)).repeat(3, 0)
    vectors = (
        (centres + 0.14 * rng.standard_normal(centres.shape))
        .astype(np.float32)
        .astype(np.float64)
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    assert set(adjacency.sum(axis=1)) == {0, 1, 2}

    embeddings = create_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    with losing_shuffle_output(spark):
        actual = near_duplicate_vectors(embeddings).select(
            "vec_id", "n_links", "component_id"
        )
    assert_same_rows(
        actual,
        [
            (vec_id, int(edges.sum()), components[vec_id])
            for vec_id, edges in enumerate(adjacency)
        ],
    )
