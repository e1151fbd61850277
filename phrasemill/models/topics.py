"""Topic modeling with latent Dirichlet allocation, using stochastic collapsed inference (Foulds et al., KDD 2013).

A single comment is too short to capture term co-occurrence. Topics are therefore trained on *pools* of a few dozen
comments from the same thread (Mehrotra et al., SIGIR 2013), and then assigned to individual comments.

Spark ML's optimizer samples mini-batches at random, so it never sees some pools. Here the pools are partitioned into
mini-batches, and every pool is used in every epoch. All vocabulary terms are included, each with a *term weight* that
grows with how strongly its comments cluster in pools. Common words and incidental phrases don't cluster, and would
otherwise dominate the topics.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from phrasemill.functions import vectors
from phrasemill.operators.partitioning import (
    estimate_counting_partitions,
    limit_partitions_for_training,
    repartition_if_small,
)
from phrasemill.operators.skew import join_lookup
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.shipping import ship_package
from phrasemill.storage.scratch import ScratchTables
from phrasemill.storage.tables import Table

# Approximate number of count vector entries a task processes at once. It holds one value per entry and topic.
_ENTRIES_PER_BATCH = 20_000

# Dirichlet priors: pseudo-counts for each topic in a pool, and for each fully weighted term in a topic.
_TOPIC_PRIOR = 0.001
_TERM_PRIOR = 0.1

MIN_TERM_WEIGHT = 0.001

# Smooths a term's observed and expected comment pairs, so a few chance co-occurrences don't overweight a rare term.
_PAIR_PRIOR = 4


@dataclass(frozen=True)
class TopicSettings:
    topics: int = 20
    leading_terms: int = 10
    comments_per_pool: int = 30
    mini_batches: int = 4
    epochs: int = 3
    # Number of iterations used to estimate the topic distribution of a pool or comment.
    inference_steps: int = 10
    seed: int = 1


def write_topics(
    comments: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit a topic model and assign each comment its dominant topic.

    ``comments`` needs a unique ``id``, a ``submission_id`` and a count ``vector``. Writes two tables under ``output``:
    ``topics``, with each topic's ``weights`` by term index, and ``assignments``.

    Returns ``id``, ``topic``, the topic's ``topic_share`` of the comment and its ``leading_terms``. The last three are
    null only for comments that contain no vocabulary term.
    """
    spark = comments.sparkSession
    ship_package(spark)
    with ScratchTables(spark, "topics") as scratch:
        entries = vectors.entries("vector").alias("entries")
        comment_entries = scratch.materialize(
            comments.select("id", "submission_id", entries)
        )
        pools = _pool_comments(comment_entries, settings, scratch)
        term_weights = _compute_term_weights(pools, len(vocabulary.terms))
        weights = _learn(pools, term_weights, settings)

        model = spark.sparkContext.broadcast(
            (_term_probabilities(weights), term_weights.astype(np.float32))
        )
        assign_topics = partial(
            _assign_dominant_topics, model=model, steps=settings.inference_steps
        )
        assigned = repartition_if_small(comment_entries).mapInArrow(
            assign_topics, "id string, topic int, topic_share double"
        )
        assignments = Table(spark, f"{output}/assignments").write(assigned)

    topic_columns = {
        "topic": np.arange(settings.topics, dtype=np.int32),
        "leading_terms": _top_terms(weights, vocabulary.terms, settings.leading_terms),
        "weights": pa.array(list(weights), pa.list_(pa.float64())),
    }
    topics = Table(spark, f"{output}/topics").write(
        spark.createDataFrame(pa.table(topic_columns))
    )
    return assignments.join(broadcast(topics), "topic", "left").select(
        "id", "topic", "topic_share", "leading_terms"
    )


def _pool_comments(
    comments: DataFrame, settings: TopicSettings, scratch: ScratchTables
) -> DataFrame:
    """Group comments into pools with sorted ``entries``, splitting long threads to keep the pools small.

    The lookup table holds only long threads, so it is usually small enough to broadcast. The entries are then shuffled
    once, as two flat arrays, into partitions small enough to sort in memory.
    """
    num_pools = ceil(count("*") / settings.comments_per_pool).alias("pools")
    long_threads = scratch.materialize(
        comments.groupBy("submission_id").agg(num_pools).filter(col("pools") > 1)
    )
    flattened = comments.dropna(subset="submission_id").select(
        "id", "submission_id", "entries.term_index", "entries.occurrences"
    )
    pool_id = xxhash64(
        "submission_id", pmod(xxhash64("id"), coalesce("pools", lit(1)))
    ).alias("pool")
    entries = sort_array(
        flatten(collect_list(arrays_zip("term_index", "occurrences")))
    ).alias("entries")
    pools = (
        join_lookup(flattened, long_threads, "submission_id", "left")
        .select(pool_id, "term_index", "occurrences")
        .repartition(estimate_counting_partitions(comments), "pool")
        .groupBy("pool")
        .agg(entries, count("*").alias("size"))
        .select(
            "entries", "size", pmod("pool", settings.mini_batches).alias("mini_batch")
        )
    )
    return Table(comments.sparkSession, scratch.new_path()).write(pools, ["mini_batch"])


def _compute_term_weights(pools: DataFrame, terms: int) -> np.ndarray:
    """Weight each term by the cubed fraction of its co-occurrences that chance doesn't explain.

    A co-occurrence is a pair of comments in the same pool that both contain the term.
    """
    same_pool_prob = (
        pools.selectExpr(
            "try_divide(sum(size * (size - 1)), pow(sum(size), 2))"
        ).first()[0]
        or 0
    )
    doc_freq, observed_pairs = _sum_partition_matrices(
        pools, partial(_count_cooccurrences, terms=terms), (2, terms)
    )
    expected_pairs = doc_freq * (doc_freq - 1) * same_pool_prob
    return np.maximum(
        (1 - (expected_pairs + _PAIR_PRIOR) / (observed_pairs + _PAIR_PRIOR)) ** 3,
        MIN_TERM_WEIGHT,
    )


def _learn(
    pools: DataFrame, term_weights: np.ndarray, settings: TopicSettings
) -> np.ndarray:
    """Fit the ``[topic, term]`` weight matrix. Its size is bounded by the vocabulary size."""
    weights = (
        np.random.default_rng(settings.seed).gamma(
            100, 0.01, (settings.topics, len(term_weights))
        )
        * term_weights
    )
    for step in range(settings.epochs * settings.mini_batches):
        model = pools.sparkSession.sparkContext.broadcast(
            (_term_probabilities(weights), term_weights.astype(np.float32))
        )
        count_fn = partial(
            _expected_counts, model=model, steps=settings.inference_steps
        )
        counts = _sum_partition_matrices(
            pools.filter(col("mini_batch") == step % settings.mini_batches),
            count_fn,
            weights.shape,
        )
        model.destroy()
        weights += (
            _TERM_PRIOR * term_weights + settings.mini_batches * counts - weights
        ) / np.sqrt(step + 2)
    return weights


def _sum_partition_matrices(
    pools: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each partition and sum the resulting matrices row by row on the executors."""

    def emit_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"row": np.arange(shape[0]), "counts": list(count_fn(batches))}
        )

    if 0 in shape:
        return np.zeros(shape)
    total = vector_to_array(Summarizer.sum(array_to_vector(col("counts")))).alias(
        "counts"
    )
    sums = (
        limit_partitions_for_training(pools)
        .mapInArrow(emit_matrix_rows, "row bigint, counts array<double>")
        .groupBy("row")
        .agg(total)
        .toArrow()
    )
    return (
        np.stack(sums.sort_by("row")["counts"].to_numpy())
        if len(sums)
        else np.zeros(shape)
    )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch], terms: int) -> np.ndarray:
    counts = np.zeros((2, terms))
    for batch in batches:
        pool = batch["entries"].value_parent_indices().to_numpy()
        term = batch["entries"].flatten().field(0).to_numpy()
        keys, doc_freq = np.unique(pool * terms + term, return_counts=True)
        counts += [
            np.bincount(keys % terms, weights, terms)
            for weights in (doc_freq, doc_freq * (doc_freq - 1))
        ]
    return counts


def _expected_counts(
    batches: Iterator[pa.RecordBatch], model: Broadcast, steps: int
) -> np.ndarray:
    counts = np.zeros(model.value[0].shape)
    for _, terms, topic_entry_counts, _ in _infer(batches, model, steps):
        for topic_totals, entry_counts in zip(counts, topic_entry_counts):
            np.add.at(topic_totals, terms, entry_counts.astype(np.float64))
    return counts


def _assign_dominant_topics(
    batches: Iterator[pa.RecordBatch], model: Broadcast, steps: int
) -> Iterator[pa.RecordBatch]:
    for rows, _, _, totals in _infer(batches, model, steps):
        is_empty = ~totals.any(axis=0)
        topics = totals.argmax(axis=0).astype(np.int32)
        shares = totals.max(axis=0) / (totals.sum(axis=0) + is_empty)
        yield pa.record_batch(
            {
                "id": rows["id"],
                "topic": pa.array(topics, mask=is_empty),
                "topic_share": pa.array(shares, mask=is_empty),
            }
        )


def _infer(
    batches: Iterator[pa.RecordBatch], model: Broadcast, steps: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Run the E-step, distributing the weighted term counts across topics.

    For each chunk, yields its rows, the term indices of their entries, and the expected counts by ``[topic, entry]``
    and by ``[topic, row]``.
    """
    term_probs, term_weights = model.value
    for batch in batches:
        chunk_size = (
            _ENTRIES_PER_BATCH * len(batch) // (len(batch["entries"].flatten()) + 1) + 1
        )
        for rows in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            terms, counts = (
                field.to_numpy() for field in rows["entries"].flatten().flatten()
            )
            lengths = rows["entries"].value_lengths().to_numpy()
            offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
            probs = term_probs.take(terms, axis=1)
            weighted_counts = term_weights[terms] * counts.astype(np.float32)
            totals = np.zeros((len(probs), len(rows)))
            for _ in range(steps):
                topic_entry_counts = np.repeat(
                    (totals + _TOPIC_PRIOR).astype(np.float32), lengths, axis=1
                )
                topic_entry_counts *= probs
                topic_entry_counts *= weighted_counts / topic_entry_counts.sum(axis=0)
                totals[:, lengths > 0] = np.add.reduceat(
                    topic_entry_counts, offsets, axis=1
                )
            yield rows, terms, topic_entry_counts, totals


def _term_probabilities(weights: np.ndarray) -> np.ndarray:
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def _top_terms(weights: np.ndarray, terms: list[str], top_n: int) -> list[str]:
    """Return each topic's top terms, ranked by weight times the topic's share of the term's total weight."""
    relevance = weights**2 / weights.sum(axis=0)
    return [
        " ".join(terms[index] for index in np.argsort(-scores, kind="stable")[:top_n])
        for scores in relevance
    ]
