"""Making this package importable in the Python workers of a cluster."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tarnhouse import storage
from tarnhouse.plans.scratch import new_scratch_folder

_PACKAGE = Path(__file__).parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, as `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        uri = storage.qualified_uri(spark, f"{new_scratch_folder(spark)}.zip")
        storage.write_bytes(spark, uri, buffer.getvalue())
        sc.addPyFile(uri)
        _shipped_app_ids.add(sc.applicationId)
