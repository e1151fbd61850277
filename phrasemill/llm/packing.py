"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Only the length histogram is collected to the driver. The packing plan built from it (see ``patterns``) maps the n-th
piece of each length to a sequence, so the only remaining distributed work is to number the pieces of each length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from phrasemill.llm.patterns import Pattern, plan_patterns
from phrasemill.llm.pieces import SEQUENCE_TOKENS
from phrasemill.operators.partitioning import shuffle_partitions
from phrasemill.storage.scratch import ScratchTables, materialize

# Maximum number of histogram bins, which bounds the size of the plan. Longer sequences use wider bins.
MAX_SIZES = 2048


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` (contiguous from 0), replacing any such existing columns.

    Only ``length`` is required, and must be between 1 and ``max_tokens``; all other columns pass through, including
    nulls. Duplicate rows are packed separately. Pieces of equal length are assigned in row hash order, so results are
    deterministic. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    bin_width = -(-max_tokens // MAX_SIZES)
    capacity = max_tokens // bin_width
    size = when(
        col("length").between(1, max_tokens),
        least(ceil(col("length") / bin_width), lit(capacity)),
    )
    row_struct = struct("*")
    # A single length can dominate the corpus, so salt each length into slices to avoid skew when numbering rows.
    binned = pieces.select(
        row_struct.alias("piece"),
        size.alias("size"),
        xxhash64(row_struct.cast("string")).alias("order"),
    )
    binned = binned.withColumn("slice", pmod("order", lit(shuffle_partitions(spark))))

    with ScratchTables(spark, "packing") as scratch:
        binned = scratch.materialize(binned)
        slice_counts = scratch.materialize(binned.groupBy("size", "slice").count())
        histogram = np.zeros(capacity + 1, np.int64)
        for piece_size, count in slice_counts.groupBy("size").sum("count").collect():
            if piece_size is None:
                raise ValueError(
                    f"{count} pieces have no length from 1 to {max_tokens}"
                )
            histogram[piece_size] = count
        placements = broadcast(
            spark.createDataFrame(_build_placement_table(plan_patterns(histogram)))
        )

        slice_offset = F.sum("count").over(
            Window.partitionBy("size").orderBy("slice")
        ) - col("count")
        index_in_slice = (
            row_number().over(Window.partitionBy("size", "slice").orderBy("order")) - 1
        )
        numbered = binned.join(
            slice_counts.withColumn("earlier", slice_offset), ["size", "slice"]
        ).select("piece", "size", (col("earlier") + index_in_slice).alias("number"))
        assigned = numbered.join(placements, "size").filter(
            "number >= first_number AND number < end_number"
        )
        assigned = assigned.withColumn(
            "sequence_id",
            expr("first_sequence + (number - first_number) div per_sequence"),
        )
        running_length = F.sum("piece.length").over(
            Window.partitionBy("sequence_id").orderBy(desc("size"), "number")
        )
        piece = (
            col("piece")
            .withField("sequence_id", col("sequence_id"))
            .withField("offset", col("offset"))
        )
        packed = assigned.withColumn(
            "offset", running_length - col("piece.length")
        ).select(piece.alias("piece"))
        return materialize(packed.select("piece.*"), "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_placement_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with one row per pattern and size, mapping a range of piece numbers to its sequences."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for repeats, sizes in patterns:
        for size, per_sequence in sizes.items():
            rows.append(
                (
                    size,
                    assigned_counts[size],
                    assigned_counts[size] + repeats * per_sequence,
                    first_sequence,
                    per_sequence,
                )
            )
            assigned_counts[size] += repeats * per_sequence
        first_sequence += repeats
    column_names = [
        "size",
        "first_number",
        "end_number",
        "first_sequence",
        "per_sequence",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
        names=column_names,
    )
