"""Distribute the library's source code to the executors."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gemtally.storage import create_scratch_folder

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so tasks can import it without installing it.

    Skipped if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = (
        create_scratch_folder(spark, "library")
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.full_uri)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
