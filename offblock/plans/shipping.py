"""Distribute the library to executors so that Python workers can import it."""

import zipfile
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent.parent
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    This is a no-op if the library was loaded from an archive (e.g. ``--py-files``), as executors already have it.
    """
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-source.zip"
    )
    with _shipping_lock:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.write(
                    module_path, module_path.relative_to(_PACKAGE_DIR.parent)
                )
        spark.sparkContext.addPyFile(str(archive_path))
