"""List a folder of raw files into a manifest table and read the files, both on the executors.

Spark's built-in file sources hold the whole listing on the driver and silently skip hidden and
empty files. This module traverses breadth-first instead: tasks list one level of folders into a
checkpointed table, whose subfolders are the next level's input. The driver only counts each level.
"""

import logging
from functools import partial
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from samplelink.operators.stacking import stack
from samplelink.sources import file_tasks
from samplelink.workspace import checkpoint_to_table, exists, qualify_path, walk_files

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(file_tasks)

ENTRY = from_arrow_schema(file_tasks.ENTRY_SCHEMA)

# Matches the names that Spark and Hadoop use for in-progress or auxiliary files and folders.
HIDDEN_FILE_PATTERN = r"(?:\A|/)[_.]|\._COPYING_\z"

FILES_PER_TASK = 10_000
BYTES_PER_TASK = 64 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a checkpointed manifest of all files under ``folder``, even hidden and empty ones.

    ``file_name`` is the path relative to the folder, and ``millis`` is the modification time.
    ``file_id`` changes whenever either of these or the ``length`` does. ``status`` is ``hidden``,
    ``empty``, ``ready``, or ``missing`` for a name that does not resolve to a file: a broken
    symlink, or one that points to an ancestor folder. Other symlinks are followed.

    Distributed listing requires that the executors can open the folder through Arrow: on a shared
    mount, HDFS, S3 or GCS. Any other Hadoop file system gives the same table, listed on the driver.
    """
    root = _resolve_root(spark, folder)
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    if _is_arrow_readable(root):
        entries_df = _list_files_on_executors(spark, root)
    else:
        log.warning("executors cannot list %s themselves, so the driver does", root)
        entries_df = _list_files_on_driver(spark, root)
    status = (
        when(col("file_name").rlike(HIDDEN_FILE_PATTERN), "hidden")
        .when(isnull("length"), "missing")
        .otherwise(expr("IF(length = 0, 'empty', 'ready')"))
    )
    file_id = xxhash64(_file_uri(root), "length", "millis").alias("file_id")
    return checkpoint_to_table(
        entries_df.select(
            file_id, "file_name", "length", "millis", status.alias("status")
        )
    )


def with_file_contents(
    manifest_df: DataFrame, folder: str, is_too_large: Column
) -> DataFrame:
    """Repartition the given manifest rows and add the ``content`` of each ready file.

    Reads are lazy: a file is opened only if its row and content survive downstream filters and
    column pruning. A file modified since it was listed has null content and gets a new id in the
    next listing. A file that ``is_too_large`` is not loaded and gets a ``location`` instead: its
    ``address``, plus the ``length`` and ``millis`` that later readers use to detect changes.
    """
    spark = manifest_df.sparkSession
    root = _resolve_root(spark, folder)
    is_ready = expr("status = 'ready'")
    if not _is_arrow_readable(root):
        return _with_contents_via_hadoop(manifest_df, root)

    def read(names: pa.Array, lengths: pa.Array, millis: pa.Array) -> pa.Array:
        return file_tasks.read_files(root, names, lengths, millis)

    should_read = is_ready & ~is_too_large
    n_files, total_bytes = manifest_df.agg(
        count("*"), F.sum(when(should_read, col("length")))
    ).first()
    name_to_read = when(should_read, col("file_name"))
    location = struct(_file_uri(root).alias("address"), "length", "millis")
    return manifest_df.repartition(
        _get_num_partitions(spark, n_files, total_bytes or 0), "file_id"
    ).withColumns(
        {
            "content": arrow_udf(read, "binary")(name_to_read, "length", "millis"),
            "location": when(is_ready & is_too_large, location),
        }
    )


def content_digest(files_df: DataFrame) -> Column:
    """Return each file's SHA-256, computed from its ``content`` or, if null, its ``location``."""

    def digest(locations: pa.Array) -> pa.Array:
        return file_tasks.digest_files(locations)

    if "location" not in files_df.columns:
        return sha2("content", 256)
    return coalesce(sha2("content", 256), arrow_udf(digest, "string")("location"))


def _list_files_on_executors(spark: SparkSession, root: str) -> DataFrame:
    level_dfs, n_files = [], 0
    folders_df = spark.sql("SELECT '' AS file_name")
    n_folders = 1
    while n_folders:
        partitioned_df = (
            folders_df.repartition(_get_num_partitions(spark, n_folders))
            if n_folders > 1
            else folders_df
        )
        level_df = checkpoint_to_table(
            partitioned_df.mapInArrow(partial(file_tasks.list_folders, root), ENTRY)
        )
        n_folders, n_entries = level_df.agg(count_if("is_folder"), count("*")).first()
        n_files += n_entries - n_folders
        folders_df = level_df.where("is_folder").select("file_name")
        level_dfs.append(level_df.where("NOT is_folder"))
    # Repartition so that the metadata requests for one huge folder are spread across the cluster.
    files_df = stack(level_dfs).repartition(
        _get_num_partitions(spark, n_files), "file_name"
    )
    return files_df.mapInArrow(partial(file_tasks.measure_files, root), ENTRY)


def _list_files_on_driver(spark: SparkSession, root: str) -> DataFrame:
    entries = (
        (path[len(root) + 1 :], *metadata, False)
        for path, *metadata in walk_files(spark, root)
    )
    chunk_dfs = [spark.createDataFrame(file_tasks.ENTRY_SCHEMA.empty_table())]
    for chunk in batched(entries, 10 * FILES_PER_TASK):
        arrow_table = pa.table(list(zip(*chunk)), schema=file_tasks.ENTRY_SCHEMA)
        chunk_dfs.append(checkpoint_to_table(spark.createDataFrame(arrow_table)))
    return stack(chunk_dfs)


def _with_contents_via_hadoop(manifest_df: DataFrame, root: str) -> DataFrame:
    (min_millis,) = manifest_df.agg(F.min("millis")).first()
    contents_df = (
        manifest_df.sparkSession.read.load(root, "binaryFile", recursiveFileLookup=True)
        .where(f"modificationTime >= timestamp_millis({min_millis or 0})")
        .selectExpr(
            "xxhash64(path, length, unix_millis(modificationTime)) AS file_id",
            "content",
        )
    )
    return manifest_df.join(contents_df.hint("merge"), "file_id", "left")


def _is_arrow_readable(root: str) -> bool:
    try:
        file_system, path = file_tasks.open_root(root)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _get_num_partitions(
    spark: SparkSession, n_entries: int, total_bytes: int = 0
) -> int:
    """Return enough partitions to use every core and to cap the entries and bytes per task."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_entries)
    return max(
        usable_cores,
        ceil(n_entries / FILES_PER_TASK),
        ceil(total_bytes / BYTES_PER_TASK),
        1,
    )


def _resolve_root(spark: SparkSession, folder: str) -> str:
    return qualify_path(spark, folder).rstrip("/")


def _file_uri(root: str) -> Column:
    return concat(lit(f"{root}/"), "file_name")
