"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Every vector keeps a list of its nearest neighbours so far. Each pass assigns it to several candidate groups
(``places``): its own, those of its neighbours, and a few random-hyperplane LSH buckets (cells), which also seed the
lists. Vectors in a group are compared pairwise, which covers neighbours of neighbours, and each keeps its best
candidates. A link is a pair that meets the similarity threshold; a list full of links is saturated and grows. An audit
checks a sample's links against brute force. The search stops when no list is saturated, almost no links are new, and
the audited recall has reached its target.

Vectors dominate the shuffle size, so they are shuffled in their input precision. Tasks upcast and normalize them.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    log2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from phrasemill.llm.arrays import (
    list_column,
    list_parts,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from phrasemill.llm.components import connected_components
from phrasemill.llm.steps import stored_steps
from phrasemill.llm.tasks import bucket_count, map_batches, map_groups
from phrasemill.operators.skew import join_lookup
from phrasemill.storage.scratch import ScratchTables, materialize

THRESHOLD = 0.98

# Initial capacity of a neighbour list, and the factor by which it grows whenever it is saturated.
NEIGHBOURS = 8
GROWTH = 16

# Per pass, a vector is assigned to this many neighbours' groups and this many LSH buckets of about CELL_SIZE vectors.
NEIGHBOUR_VISITS = 4
CELL_VISITS = 4
CELL_SIZE = 128

# Skewed groups are split into slices of about this many vectors, and at most two slices are compared at a time.
SLICE = 1024

# Convergence tolerance: iteration continues while more than this fraction of the linked vectors gain a link.
SETTLED_SHARE = 0.001

# The audit samples blocks of AUDIT_SIZE vectors until AUDIT_LINKED of them have a link. Each block is compared with all
# vectors, so without a block limit the audit of a table that has no links would compare all pairs.
AUDIT_SIZE = 2_000
AUDIT_LINKED = 100
MAX_AUDIT_BLOCKS = 200

TARGET_RECALL = 0.99
MAX_PASSES = 40

_VALUES_PER_BUCKET = 2_000_000

_NODE = "id bigint, family bigint, cell_bits int, vector {}"
_GRAPH = f"{_NODE}, neighbours array<bigint>, cosines array<double>, capacity bigint, links bigint, gained boolean"
_VISITS = "id bigint, vector {}, floor double, capacity bigint, places array<bigint>"
_OFFERS = "id bigint, neighbours array<bigint>, cosines array<double>"

_log = logging.getLogger(__name__)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    audit_size: int = AUDIT_SIZE,
    target_recall: float = TARGET_RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``, plus the run's ``audited_recall``.

    Vectors link only if they have the same label and dimension and their cosine similarity, in double precision, is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id. The audit runs a brute-force search for ``audit_size`` vectors at a time, until ``AUDIT_LINKED``
    have a link or none remain. Recall is the mean fraction of their true links that was found, and the job fails if it
    cannot reach ``target_recall``. It is null when unknown: if no audited vector has a link, or too few do after
    ``MAX_AUDIT_BLOCKS``.

    A row has no links if its id, label or vector is null, or the vector is empty, zero, or has a null or non-finite
    component. Identical vectors are searched once and always link, as do duplicate rows. Ties in similarity are broken
    deterministically by hash. Other columns are ignored, and empty input returns an empty result.
    """
    [(_, input_type)] = embeddings.select(vector_column).dtypes
    rows = embeddings.select(
        col(id_column).cast("bigint").alias("vec_id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        col(vector_column)
        .cast(input_type if input_type == "array<float>" else "array<double>")
        .alias("vector"),
    )
    is_valid = expr("""
        vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))""")
    dedup_key = struct(
        xxhash64("label", "vector").alias("one"),
        xxhash64("vector", "label").alias("other"),
    )
    rows = rows.withColumn("key", when(is_valid, dedup_key))

    with stored_steps(embeddings.sparkSession, "neighbours") as scratch:
        family = first(xxhash64("label", size("vector"))).alias("family")
        vector = first("vector").alias("vector")
        grouped_by_key = rows.filter("key IS NOT NULL").groupBy("key")
        distinct_vectors = scratch.materialize(
            grouped_by_key.agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("rows"),
                family,
                vector,
            )
            # Use a surrogate key, since distinct vectors may have duplicate input ids.
            .withColumn("id", xxhash64("first_id", "key"))
        )
        nodes = scratch.materialize(_build_nodes(distinct_vectors, scratch))
        nn_descent = _NNDescent(threshold, scratch)
        ground_truth, is_conclusive = nn_descent.audit(nodes, audit_size)
        graph, recall = nn_descent.run(nodes, ground_truth, target_recall)

        directed_links = graph.selectExpr(
            "id", "explode(slice(neighbours, 1, int(links))) AS other"
        )
        pairs = directed_links.selectExpr(
            "stack(2, id, other, other, id) AS (near, id)"
        ).distinct()
        pairs = scratch.materialize(
            pairs.join(distinct_vectors.select("id", "first_id", "rows"), "id")
        )
        node_lookup = distinct_vectors.select(
            col("id").alias("near"), col("first_id").alias("node"), "key", "rows"
        )
        links = (
            pairs.join(node_lookup, "near")
            .filter("node > first_id")
            .select("node", "first_id")
        )
        components = connected_components(scratch.materialize(links), scratch)
        link_counts = pairs.groupBy("near").agg(F.sum("rows").alias("linked_rows"))
        results_by_key = (
            node_lookup.join(link_counts, "near", "left")
            .join(components, "node", "left")
            .selectExpr(
                "key",
                "rows - 1 + nvl(linked_rows, 0) AS n_links",
                "nvl(component, node) AS smallest",
            )
        )
        result = join_lookup(
            rows.select("vec_id", "key"),
            scratch.materialize(results_by_key),
            "key",
            "left",
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("smallest", "vec_id").alias("component_id"),
            coalesce(col("smallest") == col("vec_id"), lit(True)).alias("kept"),
            lit(recall if is_conclusive else None)
            .cast("double")
            .alias("audited_recall"),
        )
        return materialize(result, "near-duplicate-vectors")


def _build_nodes(distinct_vectors: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Build a node per distinct vector, with the number of LSH hyperplanes for its family (label and dimension)."""
    num_bits = greatest(ceil(log2(count("*") / CELL_SIZE)), lit(0)).cast("int")
    families = scratch.materialize(
        distinct_vectors.groupBy("family").agg(num_bits.alias("cell_bits"))
    )
    return join_lookup(distinct_vectors, families, "family", "left").select(
        "id", "family", "cell_bits", "vector"
    )


@dataclass(frozen=True)
class _NNDescent:
    threshold: float
    scratch: ScratchTables

    def audit(self, nodes: DataFrame, block_size: int) -> tuple[DataFrame, bool]:
        """Return a sample's true link counts, and whether it has enough linked vectors (or all) to estimate recall."""
        remaining = nodes
        blocks = []
        num_linked = 0
        is_conclusive = False
        while not is_conclusive and len(blocks) < MAX_AUDIT_BLOCKS:
            # The ids are hashes, so ordering by id gives a pseudorandom sample.
            sample = (
                remaining.orderBy("id")
                .limit(block_size)
                .select("id", "family", "vector")
                .toArrow()
            )
            blocks.append(self.true_links(nodes, sample))
            num_linked += blocks[-1].count()
            remaining = nodes.filter(
                col("id") > max(sample["id"].to_pylist(), default=None)
            )
            is_conclusive = num_linked >= AUDIT_LINKED or remaining.isEmpty()
        return reduce(DataFrame.union, blocks), is_conclusive

    def true_links(self, nodes: DataFrame, sample: pa.Table) -> DataFrame:
        """Count each sampled vector's links by brute force, omitting vectors that have none."""
        sample_broadcast = nodes.sparkSession.sparkContext.broadcast(sample)
        count_neighbours = partial(
            _count_true_neighbours, sample=sample_broadcast, threshold=self.threshold
        )
        counts = map_batches(
            nodes, count_neighbours, "id bigint, true_links bigint"
        ).groupBy("id")
        return self.scratch.materialize(
            counts.agg(F.sum("true_links").alias("true_links"))
        )

    def run(
        self, nodes: DataFrame, ground_truth: DataFrame, target_recall: float
    ) -> tuple[DataFrame, float | None]:
        graph = nodes.selectExpr(
            "*",
            "CAST(array() AS array<bigint>) AS neighbours",
            "CAST(array() AS array<double>) AS cosines",
            f"{NEIGHBOURS}L AS capacity",
            "0L AS links",
            "false AS gained",
        )
        metrics = _collect_progress_metrics(graph, ground_truth)
        for pass_index in range(MAX_PASSES):
            previous_graph = graph
            graph = self.scratch.materialize(self._refined(graph, pass_index, metrics))
            self.scratch.discard(previous_graph)
            metrics = _collect_progress_metrics(graph, ground_truth)
            _log.info("pass %d: %s", pass_index + 1, metrics.asDict())
            converged = (
                pass_index > 0
                and metrics.saturated == 0
                and metrics.gained <= SETTLED_SHARE * metrics.linked
            )
            if converged and (
                metrics.recall is None or metrics.recall >= target_recall
            ):
                return graph, metrics.recall
        raise RuntimeError(
            f"the neighbour graph is unfinished after {MAX_PASSES} passes: {metrics.asDict()}"
        )

    def _refined(self, graph: DataFrame, number: int, metrics: Row) -> DataFrame:
        spark = graph.sparkSession
        vector_type = dict(graph.dtypes)["vector"]
        assign_groups = partial(_assign_tiles, number=number, threshold=self.threshold)
        assignments = map_batches(graph, assign_groups, _VISITS.format(vector_type))
        assignments = assignments.select(
            "id", "vector", "floor", "capacity", explode("places").alias("place")
        )
        skewed_groups = (
            assignments.groupBy("place")
            .agg(ceil(count("*") / SLICE).alias("slices"))
            .filter("slices > 1")
        )
        assignments = assignments.join(
            self.scratch.materialize(skewed_groups), "place", "left"
        ).fillna({"slices": 1})
        assignments = assignments.withColumn(
            "slice", pmod(xxhash64("id", "place"), col("slices"))
        )
        # Only a vector with more links than fit in a slice needs to be compared with the other slices.
        paired_slice = explode(
            expr(f"if(capacity > {SLICE}, sequence(0, slices - 1), array(slice))")
        )
        assignments = assignments.withColumn("met", paired_slice).withColumns(
            {
                "tile": expr("xxhash64(place, least(slice, met), slice + met)"),
                "side": expr("sign(slice - met)"),
            }
        )

        groups_per_vector = NEIGHBOUR_VISITS + CELL_VISITS + 1
        num_buckets = lit(
            bucket_count(spark, groups_per_vector * metrics.volume, _VALUES_PER_BUCKET)
        )
        assignments = assignments.drop("place", "slices", "slice", "met").withColumn(
            "bucket", pmod("tile", num_buckets)
        )
        candidates = map_groups(assignments, "bucket", _find_tile_candidates, _OFFERS)
        merge_input = graph.unionByName(
            candidates, allowMissingColumns=True
        ).withColumn("bucket", pmod("id", num_buckets))
        return map_groups(
            merge_input,
            "bucket",
            partial(_merge_candidates, threshold=self.threshold),
            _GRAPH.format(vector_type),
        )


def _collect_progress_metrics(graph: DataFrame, ground_truth: DataFrame) -> Row:
    return (
        graph.join(broadcast(ground_truth), "id", "left")
        .selectExpr(
            "count_if(links > 0) AS linked",
            "count_if(gained) AS gained",
            f"count_if(gained AND capacity > {NEIGHBOURS} AND links * {GROWTH} = capacity) AS saturated",
            "avg(least(links, true_links) / true_links) AS recall",
            "coalesce(sum(size(vector) + capacity), 0) AS volume",
        )
        .first()
    )


def _assign_tiles(
    batches: Iterator[pa.RecordBatch], number: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's groups (``places``) for pass ``number`` and its minimum candidate similarity (``floor``)."""
    salt = mix64(np.array([number + 1]))
    for batch in batches:
        (neighbours, lengths), (cosines, _) = list_parts(
            batch["neighbours"]
        ), list_parts(batch["cosines"])
        lowest_cosine = np.append(np.inf, cosines)[np.cumsum(lengths)]
        min_similarity = np.where(
            lengths < NEIGHBOURS, -np.inf, np.minimum(lowest_cosine, threshold)
        )

        # All vectors rank groups by the same hash, so those with overlapping neighbour lists tend to pick the same ones.
        neighbour_groups = mix64(neighbours.view(np.uint64) ^ salt)
        row_indices = list_parent_indices(lengths)
        selected = np.lexsort((neighbour_groups, row_indices))[
            concat_ranges(0, lengths) < NEIGHBOUR_VISITS
        ]
        base_groups = np.column_stack(
            [
                mix64(batch["id"].to_numpy().view(np.uint64) ^ salt),
                _assign_lsh_buckets(batch, number),
            ]
        )
        row_indices = np.concatenate(
            [
                row_indices[selected],
                np.repeat(np.arange(len(batch)), base_groups.shape[1]),
            ]
        )
        group_ids = np.concatenate([neighbour_groups[selected], base_groups.ravel()])[
            np.argsort(row_indices, kind="stable")
        ].view(np.int64)
        columns = [
            batch["id"],
            batch["vector"],
            min_similarity,
            batch["capacity"],
            list_column(group_ids, np.bincount(row_indices)),
        ]
        yield pa.record_batch(columns, ["id", "vector", "floor", "capacity", "places"])


def _assign_lsh_buckets(nodes: pa.RecordBatch, number: int) -> np.ndarray:
    """Return each vector's LSH bucket ids under the random hyperplanes of pass ``number``."""
    values, lengths = _normalize_vectors(nodes["vector"])
    family = nodes["family"].to_numpy()
    num_bits = nodes["cell_bits"].to_numpy().astype(np.int64)
    signatures = np.zeros((len(nodes), CELL_VISITS), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        unit_vectors = values[
            concat_ranges(lengths_to_offsets(lengths)[rows], lengths[rows])
        ].reshape(-1, length)
        for bit in range(num_bits[rows].max()):
            hyperplanes = np.random.default_rng([number, bit]).standard_normal(
                (length, CELL_VISITS)
            )
            signatures[rows] |= (unit_vectors @ hyperplanes > 0) << bit
    signatures &= (1 << num_bits[:, None]) - 1
    return mix64(
        mix64(signatures * CELL_VISITS + np.arange(CELL_VISITS) + (number << 48))
        ^ family.view(np.uint64)[:, None]
    )


def _find_tile_candidates(visits: pa.Table) -> pa.Table:
    """Find each vector's top candidates on the opposite side of its tile, or in the whole tile if it has one side."""
    visits = visits.sort_by(
        [("tile", "ascending"), ("side", "ascending"), ("id", "ascending")]
    )
    ids, side, min_similarity, capacity = (
        visits[name].to_numpy() for name in ("id", "side", "floor", "capacity")
    )
    counts = np.zeros(len(ids), np.int64)
    candidate_ids = []
    similarities = []
    for rows, unit_vectors in _iter_group_matrices(visits, "tile"):
        cosines = unit_vectors @ unit_vectors.T
        is_candidate = (cosines >= min_similarity[rows, None]) & (
            side[rows, None] == -side[rows]
        )
        np.fill_diagonal(is_candidate, False)
        if (is_candidate.sum(axis=1) > capacity[rows]).any():
            sorted_cosines = np.sort(np.where(is_candidate, cosines, -np.inf), axis=1)
            is_candidate &= cosines >= np.take_along_axis(
                sorted_cosines,
                np.maximum(len(unit_vectors) - capacity[rows, None], 0),
                1,
            )
        counts[rows] = is_candidate.sum(axis=1)
        candidate_ids.append(ids[rows][is_candidate.nonzero()[1]])
        similarities.append(cosines[is_candidate])
    list_arrays = (
        list_column(np.concatenate(parts), counts[counts > 0])
        for parts in (candidate_ids, similarities)
    )
    return pa.table(
        [ids[counts > 0], *list_arrays], names=["id", "neighbours", "cosines"]
    )


def _merge_candidates(received: pa.Table, threshold: float) -> pa.Table:
    """Merge candidates into each vector's neighbour list, and increase the capacity of saturated lists."""
    nodes = received.filter(received["capacity"].is_valid()).sort_by("id")
    (neighbours, lengths), (cosines, _) = list_parts(
        received["neighbours"]
    ), list_parts(received["cosines"])
    row_indices = np.repeat(
        np.searchsorted(nodes["id"].to_numpy(), received["id"].to_numpy()), lengths
    )
    candidates = pa.table(
        {"row": row_indices, "neighbour": neighbours, "cosine": cosines}
    )
    candidates = candidates.group_by(["row", "neighbour"], use_threads=False).aggregate(
        [("cosine", "max")]
    )
    candidates = candidates.sort_by(
        [("row", "ascending"), ("cosine_max", "descending"), ("neighbour", "ascending")]
    )
    row_indices, neighbours, cosines = (
        candidates[name].to_numpy() for name in ("row", "neighbour", "cosine_max")
    )

    capacity = nodes["capacity"].to_numpy()
    rank = concat_ranges(0, np.bincount(row_indices, minlength=len(nodes)))
    is_link = (cosines >= threshold) & (rank < capacity[row_indices])
    keep_mask = is_link | (rank < NEIGHBOURS)
    link_counts, lengths = (
        np.bincount(row_indices[mask], minlength=len(nodes))
        for mask in (is_link, keep_mask)
    )
    return pa.table(
        {
            **{name: nodes[name] for name in ("id", "family", "cell_bits", "vector")},
            "neighbours": list_column(neighbours[keep_mask], lengths),
            "cosines": list_column(cosines[keep_mask], lengths),
            "capacity": np.where(link_counts == capacity, capacity * GROWTH, capacity),
            "links": link_counts,
            "gained": link_counts > nodes["links"].to_numpy(),
        }
    )


def _count_true_neighbours(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    queries = sample.value.sort_by("family")
    query_ids = queries["id"].to_numpy()
    query_families = queries["family"].to_numpy()
    queries_by_family = {
        query_families[rows.start]: (rows, unit_vectors)
        for rows, unit_vectors in _iter_group_matrices(queries, "family")
    }
    counts = np.zeros(len(queries), np.int64)
    blocks = (
        batch.slice(start, SLICE)
        for batch in batches
        for start in range(0, len(batch), SLICE)
    )
    for block in (block.sort_by("family") for block in blocks):
        ids = block["id"].to_numpy()
        families = block["family"].to_numpy()
        for rows, unit_vectors in _iter_group_matrices(block, "family"):
            if families[rows.start] in queries_by_family:
                query_rows, query_vectors = queries_by_family[families[rows.start]]
                counts[query_rows] += (
                    (query_vectors @ unit_vectors.T >= threshold)
                    & (query_ids[query_rows, None] != ids[rows])
                ).sum(1)
    yield pa.record_batch(
        {"id": query_ids[counts > 0], "true_links": counts[counts > 0]}
    )


def _iter_group_matrices(
    rows: pa.Table | pa.RecordBatch, key: str
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the matrix of unit vectors for each run of consecutive rows with the same ``key``."""
    values, lengths = _normalize_vectors(rows["vector"])
    offsets = lengths_to_offsets(lengths)
    group_bounds = lengths_to_offsets(
        run_lengths(run_start_mask(rows[key].to_numpy()))
    ).tolist()
    for start, end in zip(group_bounds, group_bounds[1:]):
        yield slice(start, end), values[offsets[start] : offsets[end]].reshape(
            end - start, -1
        )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return their flattened float64 components and the dimension of each."""
    values, lengths = list_parts(vectors)
    values = values.astype(np.float64)
    offsets = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets)), lengths)
    return values, lengths
