"""Makes this package importable in Python workers, as ``--py-files`` does for submitted jobs."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application; Spark distributes the archive."""
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)
