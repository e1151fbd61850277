"""Discover queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phrasemill.plans import (
    classifiers,
    cleaning,
    deliveries,
    estimates,
    feature_lists,
    features,
    ingest,
    phrases,
    ratings,
    refresh,
    scoring,
    stores,
    streams,
    threads,
    vocabularies,
)
from phrasemill.storage.tables import Table

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    deliveries,
    ingest,
    cleaning,
    features,
    stores,
    threads,
    ratings,
    feature_lists,
    vocabularies,
    phrases,
    estimates,
    classifiers,
    refresh,
    scoring,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``(spark, tables)``, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "tables"]
    }


def run_query(spark: SparkSession, source: str, output: str, name: str) -> DataFrame:
    """Run the named query on the archive at ``source`` and write its result to the table ``output``.

    Any artifacts are saved in subfolders of ``output``, such as ``vocabulary``, ``vectors`` and ``models``.
    """
    query = all_queries()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    return Table(spark, output).write(
        query(spark, source, output) if accepts_output else query(spark, source)
    )
