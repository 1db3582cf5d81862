"""Measure shuffle write size in a local Spark session."""

from contextlib import suppress
from pathlib import Path


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the size in bytes of the new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    total_bytes = 0
    for path in list_shuffle_files() - existing_files:
        # Spark's background cleanup may already have deleted the file.
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return result, total_bytes
