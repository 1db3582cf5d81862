"""Streaming reads and writes for folders of binary files, with one file per partition.

Each task attempt writes to a unique hidden file and then renames it, so failed or retried tasks
never expose partial output. The manifest is written last and marks the folder as committed.
"""

import json
from collections.abc import Callable
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from samplelink.llm.batches import Batches
from samplelink.llm.cluster import prepare_executors
from samplelink.sources.file_tasks import open_root
from samplelink.sources.listing import list_files
from samplelink.workspace import exists, qualify_path, read_text_file, write_text_file

MANIFEST_FILE = "_manifest.json"
STARTED_MARKER = "_started"
TASK_BYTES = 128 << 20
BUFFER_BYTES = 1 << 20


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_fn: Callable[[Batches, pa.NativeFile], int],
) -> None:
    """Write each non-empty partition to a file with ``write_fn``, which returns the item count.

    The manifest lists the files in partition order, each with its item ``count`` and ``start`` offset
    (the total count of all earlier files). Raises ``FileExistsError`` if a manifest already exists.
    """
    spark = df.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} has been written already")

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_system, path = open_root(folder)
        name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
        temp_path = f"{path}/.{name}.{uuid4().hex}"
        file_system.create_dir(path)
        with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as file:
            count = write_fn(chain([first_batch], batches), file)
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"name": [name], "count": [count]})

    prepare_executors(spark)
    write_text_file(spark, f"{folder}/{STARTED_MARKER}", "")
    written_files = df.mapInArrow(write_partition, "name string, count long").collect()
    entries, start = [], 0
    for name, count in sorted(written_files):
        entries.append({"name": name, "start": start, "count": count})
        start += count
    write_text_file(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(entries, indent=1))


def read_files(
    spark: SparkSession,
    folder: str,
    read_fn: Callable[[pa.NativeFile, dict], Batches],
    schema: str,
) -> DataFrame:
    """Read a folder by calling ``read_fn`` on each file and its manifest entry, one task per file."""
    folder = qualify_path(spark, folder)
    manifest = read_text_file(spark, f"{folder}/{MANIFEST_FILE}")
    if not manifest:
        raise FileNotFoundError(
            f"{folder} has no manifest, so its writing did not finish"
        )
    entries = json.loads(manifest)
    broadcast_entries = spark.sparkContext.broadcast(entries)

    def read_partition(batches: Batches) -> Batches:
        file_system, path = open_root(folder)
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            entry = broadcast_entries.value[file_index]
            with file_system.open_input_stream(f"{path}/{entry['name']}", None) as file:
                yield from read_fn(file, entry)

    prepare_executors(spark)
    file_indices_df = spark.range(len(entries), numPartitions=max(len(entries), 1))
    return file_indices_df.mapInArrow(read_partition, schema)


def is_external_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_files`` never started writing to ``folder``, so no manifest is expected."""
    return not any(
        exists(spark, f"{folder}/{name}") for name in (MANIFEST_FILE, STARTED_MARKER)
    )


def read_external_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    read_fn: Callable[[pa.NativeFile, dict], Batches],
    schema: str,
) -> DataFrame:
    """Read the files under ``folder`` that match ``pattern``, like ``read_files`` without a manifest."""
    root = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        file_system, path = open_root(root)
        for name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            with file_system.open_input_stream(f"{path}/{name}", None) as file:
                yield from read_fn(file, {"name": name})

    prepare_executors(spark)
    file_filter = expr("status = 'ready'") & col("file_name").rlike(pattern)
    files_df = list_files(spark, root).filter(file_filter)
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    if not num_files:
        raise FileNotFoundError(
            f"{root} has neither a manifest nor files like {pattern}"
        )
    num_partitions = min(
        num_files, max(total_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism)
    )
    return files_df.repartition(num_partitions).mapInArrow(read_partition, schema)
