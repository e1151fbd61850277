"""Replace a job's output atomically.

Each write goes to a new numbered subfolder (``v000001``, ``v000002``, ...) and ends with a commit marker. Readers use
the latest subfolder that has a marker, so an interruption at any point leaves either the old data or the new. A folder
supports one writer at a time. Superseded versions are retained unless the run that wrote them deletes them.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename
from typing import Any

from pyspark.sql import SparkSession

from phrasemill.storage import files

COMMIT_MARKER = "_COMPLETE.json"


@dataclass(frozen=True)
class Version:
    path: str
    properties: dict[str, Any]

    @property
    def name(self) -> str:
        return basename(self.path)


class VersionedFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written: set[str] = set()

    @contextmanager
    def new_version(self, **properties: Any) -> Iterator[str]:
        """Yield an unused path to write to, and commit it as the current version if the block succeeds.

        ``properties`` are serialized at commit time, so the block can still update mutable values such as lists.
        """
        path = self._path(max(self._numbers(), default=0) + 1)
        self._written.add(path)
        yield path
        files.create_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(properties))

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            marker_path = f"{self._path(number)}/{COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                yield Version(
                    self._path(number),
                    json.loads(files.read_text(self.spark, marker_path)),
                )

    def properties(self) -> dict[str, Any]:
        """Return the current version's properties, or an empty dict before the first commit."""
        return next((version.properties for version in self.history()), {})

    def superseded(self, live_versions: Collection[str] = ()) -> list[str]:
        """Return the paths of versions older than the current one, excluding those named in ``live_versions``."""
        current_name = self.current().name
        older_paths = (
            self._path(number)
            for number in sorted(self._numbers())
            if number < int(current_name[1:])
        )
        return [path for path in older_paths if basename(path) not in live_versions]

    def retire(self, live_versions: Collection[str] = ()) -> None:
        """Delete the :meth:`superseded` versions written by this instance. Versions from earlier runs are retained."""
        if not self._written:
            return
        for path in self._written.intersection(self.superseded(live_versions)):
            fs, hadoop_path = files.locate(self.spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.history(), None) is not None

    def current(self) -> Version:
        for version in self.history():
            return version
        raise FileNotFoundError(f"{self.folder} holds no complete version")

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in files.list_names(self.spark, self.folder, "v*")
            if name[1:].isdecimal()
        ]

    def _path(self, number: int) -> str:
        return f"{self.folder}/v{number:06d}"
