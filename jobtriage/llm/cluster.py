"""Distribution of the corpus operators' code to Spark executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from jobtriage.sources.files import qualify_path, write_bytes
from jobtriage.sources.storage import make_temp_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_initialized_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Does nothing if the package was loaded from an archive, as it was already distributed with `--py-files`.
    """
    sc = spark.sparkContext
    if sc in _initialized_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{make_temp_path(spark, 'library')}.zip")
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _initialized_contexts.add(sc)
