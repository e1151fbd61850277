"""Resolve each reply to the root comment of its chain using pointer jumping.

Each comment has a *pointer*: an ``ancestor``, the distance to it (``steps``), whether it is known to be the root
(``at_root``), and if so, whether the chain is broken there.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substr, when

from phrasemill.functions.posts import COMMENT_PREFIX
from phrasemill.operators.skew import join_lookup
from phrasemill.storage.scratch import ScratchTables, materialize

_POINTER_COLUMNS = ("ancestor", "steps", "at_root", "broken_chain")


def trace_roots(comments: DataFrame) -> DataFrame:
    """Compute ``root_id``, ``reply_depth`` and ``broken_chain`` for comments with a unique ``id`` and a ``parent_id``.

    A chain is broken if its root has no ``parent_id`` or replies to a missing comment. Comments in a cycle, and their
    descendants, get a null root and depth.

    Each iteration replaces a comment's pointer with its ancestor's, doubling the distance, so a chain of a million
    replies takes 20 iterations. Each one reads only the previous one's output: the comments that were still unresolved.
    """
    with ScratchTables(comments.sparkSession, "reply-chains") as scratch:
        pointers = targets = scratch.materialize(
            _init_parent_pointers(scratch.materialize(comments))
        )
        resolved = []
        # While any chain with a root is unresolved, each iteration resolves at least one of its comments.
        while (
            not pointers.filter("at_root").isEmpty()
            and not pointers.filter("NOT at_root").isEmpty()
        ):
            resolved.append(pointers.filter("at_root"))
            pointers = scratch.materialize(
                _jump_pointers(pointers.filter("NOT at_root"), targets)
            )
            targets = _next_targets(pointers)
        final_pointers = reduce(
            DataFrame.union,
            (df.select("id", *_POINTER_COLUMNS) for df in (*resolved, pointers)),
        )
        roots = final_pointers.selectExpr(
            "id",
            "if(at_root, ancestor, NULL) AS root_id",
            "int(if(at_root, steps, NULL)) AS reply_depth",
            "NOT at_root OR broken_chain AS broken_chain",
        )
        return materialize(roots, "reply-roots")


def _init_parent_pointers(comments: DataFrame) -> DataFrame:
    parent_is_comment = col("parent_id").startswith(COMMENT_PREFIX)
    replies = comments.select(
        "id",
        when(
            parent_is_comment, substr("parent_id", lit(len(COMMENT_PREFIX) + 1))
        ).alias("ancestor"),
        coalesce(parent_is_comment, lit(True)).alias("broken_chain"),
    )
    parents = comments.select(col("id").alias("ancestor"), lit(True).alias("found"))
    at_root = col("found").isNull()
    return join_lookup(replies, parents, "ancestor", "left").select(
        "id",
        when(at_root, col("id")).otherwise(col("ancestor")).alias("ancestor"),
        (~at_root).cast("bigint").alias("steps"),
        at_root.alias("at_root"),
        "broken_chain",
    )


def _jump_pointers(unresolved: DataFrame, targets: DataFrame) -> DataFrame:
    """Advance each pointer by one jump, recording the intermediate ancestor as ``via`` and ``via_steps``."""
    ancestors = targets.select(
        col("id").alias("via"), *_POINTER_COLUMNS
    ).withColumnRenamed("steps", "via_steps")
    pointers = unresolved.select("id", col("ancestor").alias("via"), "steps")
    return join_lookup(pointers, ancestors, "via").withColumn(
        "steps", col("steps") + col("via_steps")
    )


def _next_targets(pointers: DataFrame) -> DataFrame:
    """Return the next iteration's jump targets: the updated pointers and their resolved ``via`` ancestors.

    An ancestor two jumps above one reply is one jump above another, so it was already visited in this iteration.
    """
    resolved = pointers.filter("at_root").withColumns(
        {"id": col("via"), "steps": col("via_steps")}
    )
    return pointers.select("id", *_POINTER_COLUMNS).union(
        resolved.select("id", *_POINTER_COLUMNS).distinct()
    )
