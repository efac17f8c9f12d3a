"""Python worker setup for running the corpus operators in any Spark session."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import wellcast
from wellcast.sources.documents import write_new_file
from wellcast.workspace import resolve_output_dir

ARCHIVE_NAME = "wellcast-library.zip"

# Spark keeps several off-heap copies of each Arrow batch, so its 64 MB default is too large.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors and cap the Arrow batch size unless already set.

    A library imported from an archive was already distributed with ``--py-files`` and is skipped.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(wellcast.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = f"{resolve_output_dir(spark, None, 'library')}/{ARCHIVE_NAME}"
    write_new_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
