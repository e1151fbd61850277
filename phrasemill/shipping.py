"""Make this package importable on the executors for jobs that run Python code there."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from phrasemill.storage import files
from phrasemill.storage.scratch import new_folder

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors via the shared scratch folder, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_folder(spark, 'package')}.zip"
        with files.created(spark, path) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
