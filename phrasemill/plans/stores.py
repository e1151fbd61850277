"""Backfill the comment stores from the archive, and upsert delivered dumps into them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from phrasemill.concurrency import run_concurrently
from phrasemill.operators.comment_stores import (
    CleanedStore,
    CommentStore,
    LatestFetchStore,
    MonthlyStore,
)
from phrasemill.plans.deliveries import load_accepted_rows
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import COMMENTS, LoadResult
from phrasemill.storage.scratch import output_folder


def run_backfill(
    spark: SparkSession, source: str, output: str, redo: Collection[str] = ()
) -> DataFrame:
    """Backfill incomplete months in ``output`` with cleaned comments from the archive ``source``.

    Returns a summary of each month.
    """
    store = MonthlyStore(spark, output)
    store.backfill(Archive(spark, source).comments(), redo)
    return store.summary()


def run_merge(spark: SparkSession, source: str, output: str, archive: str) -> DataFrame:
    """Upsert the comment dump under ``source`` into the stores ``output/comments`` and ``output/cleaned``.

    A missing store is initialized from ``archive``. The dump's rejected lines are written to ``output/deliveries``.
    """
    delivered = LoadResult.write(
        COMMENTS.check(COMMENTS.read(spark, source)), f"{output}/deliveries"
    ).accepted()
    comment_store = CommentStore(spark, f"{output}/comments")
    cleaned_store = CleanedStore(spark, f"{output}/cleaned")
    for store in (comment_store, cleaned_store):
        if not store.exists():
            store.start(Archive(spark, archive).comments())
        store.merge(delivered)
    return comment_store.read()


def comment_store_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the archive's comments after upserting the delivered dump, with each row's merge outcome."""
    return _initialize_and_upsert(
        CommentStore(spark, output_folder(spark, output, "comments")),
        Archive(spark, tables),
    )


def cleaned_store_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the cleaned comments after upserting the delivered dump, cleaning only new and changed bodies."""
    store = CleanedStore(spark, output_folder(spark, output, "cleaned"))
    return _initialize_and_upsert(store, Archive(spark, tables)).drop("body")


def cleaned_store_backfill(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the whole archive into a table partitioned by month, and count rows, characters and n-grams per month."""
    return run_backfill(spark, tables, output_folder(spark, output, "months"))


def _initialize_and_upsert(store: LatestFetchStore, archive: Archive) -> DataFrame:
    _, delivered = run_concurrently(
        archive.spark,
        lambda: store.start(archive.comments()),
        lambda: load_accepted_rows(archive, COMMENTS),
    )
    store.merge(delivered)
    return store.read()
