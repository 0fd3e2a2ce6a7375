"""Readies a session for Python tasks: they import this package and read texts in small batches."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_sent: set[str] = set()

#: Spark sends Python tasks rows by count unless their bytes are bounded, and texts can be long.
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def ship_package(spark: SparkSession) -> None:
    """Add the package to the application's Python files, once per application.

    Tasks then import it like any module, so what a module keeps (a loaded vocabulary, a word
    cache) lives as long as the Python worker. A batch limit that the session sets itself stays.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext.applicationId in _sent:
        return
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="wearwatch-"), "wearwatch"), "zip", root, "wearwatch")
    spark.sparkContext.addPyFile(archive)
    _sent.add(spark.sparkContext.applicationId)
