"""Manage the output folder of a multi-stage job."""

import logging
from collections.abc import Mapping
from typing import Self

from pyspark.sql import SparkSession

from phrasemill.storage import files
from phrasemill.storage.tables import Table
from phrasemill.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


class Stages:
    """Stage outputs, each in its own versioned subfolder. A stage is complete only once its version is committed.

    By default every stage runs. If ``outdated`` is given, it maps stages to their stale versions, and any other
    committed version is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outdated: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._outdated = outdated

    @classmethod
    def resuming(cls, spark: SparkSession, folder: str, source: str) -> Self:
        """Resume a previous run, reusing its completed stages. That run must have used the same ``source``.

        If any source file has since been added, removed or modified, all stages are rerun.
        """
        run = VersionedFolder(spark, f"{folder}/run")
        fingerprint = files.fingerprint(spark, source)
        previous = run.properties()
        if previous and previous["source"] != source:
            raise ValueError(
                f"{folder} holds a run over {previous['source']}; use another output folder for {source}"
            )
        if previous.get("fingerprint") == fingerprint:
            return cls(spark, folder, previous["outdated"])
        if previous:
            log.warning(
                "the files under %s have changed, so all stages in %s are done again",
                source,
                folder,
            )
        outdated = {
            stage: cls(spark, folder)._version(stage)
            for stage in files.list_names(spark, folder, "*")
        }
        with run.new_version(source=source, fingerprint=fingerprint, outdated=outdated):
            return cls(spark, folder, outdated)

    def path(self, stage: str) -> str:
        return f"{self.folder}/{stage}"

    def table(self, stage: str) -> Table:
        return Table(self.spark, self.path(stage))

    def due(self, stage: str) -> bool:
        """Return whether the stage needs to run."""
        return self._outdated is None or self._version(stage) in (
            None,
            self._outdated.get(stage),
        )

    def _version(self, stage: str) -> str | None:
        return next((version.name for version in self.table(stage).history()), None)
