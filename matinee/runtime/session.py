"""SparkSession setup and distribution of this package to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from matinee.runtime.files import Folder
from matinee.runtime.scratch import scratch_path

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build exceeds the default cache size of 100 classes, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # ICU spends seconds building tables on the first lowercase call in each JVM. Java's built-in mapping does not.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_to: set[str] = set()
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("matinee").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).resolve().parents[1]
        # A package imported from an archive was submitted with ``--py-files``, so executors already have it.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            folder = Folder(spark, scratch_path(spark, "code"))
            folder.publish("matinee.zip", buffer.getvalue())
            sc.addPyFile(f"{folder.path}/matinee.zip")
        _shipped_to.add(sc.applicationId)
