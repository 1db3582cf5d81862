"""Helpers for streaming source tables and running queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from samplelink.schemas import SOURCE_SCHEMAS
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.tables import (
    FolderSource,
    InboxSource,
    Source,
    resolve_table_source,
    read_table,
)
from samplelink.workspace import checkpoint, exists


def stream_inbox(
    spark: SparkSession,
    inbox: InboxSource,
    staging_dir: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Append new ``inbox`` files to a ``lab_files`` table in ``staging_dir`` and stream that table.

    Spark's file source would miss empty files and files redelivered under the same name.
    New files are identified from the manifest, so already ingested files are not opened.
    """
    path = f"{staging_dir}/lab_files.parquet"
    new_files_df = inbox.manifest(spark)
    if exists(spark, path):
        ingested_ids_df = spark.read.schema("file_id long").parquet(path)
        new_files_df = checkpoint(
            new_files_df.join(ingested_ids_df, "file_id", "left_anti")
        )
    deliveries_df = inbox.deliveries(new_files_df)
    if not exists(spark, path) or not new_files_df.isEmpty():
        deliveries_df.write.parquet(path, mode="append")
    return _stream_files(spark, path, deliveries_df.schema, files_per_batch)


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None
) -> DataFrame:
    """Read a Parquet source table as a file stream with its declared schema."""
    table_source = resolve_table_source(source, table)
    if not isinstance(table_source, FolderSource) or table_source.format != "parquet":
        raise ValueError(
            f"table {table} can only be streamed from a folder of Parquet files"
        )
    # Validate the schema with a batch read, since the stream would fill missing columns with nulls.
    read_table(spark, source, table)
    # Use a glob so the path can be either a single file or a directory.
    path = f"{table_source.path}/{{{table}.parquet}}"
    return _stream_files(spark, path, SOURCE_SCHEMAS[table], files_per_batch)


def _stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter, path: str) -> None:
    """Process all available data, storing the streaming checkpoint next to ``path``."""
    writer = writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``process_batch`` on each micro-batch. It must be idempotent, as batches can replay."""
    run_available_now(
        df.writeStream.outputMode("update").foreachBatch(process_batch), path
    )


def append_to_table(df: DataFrame, path: str) -> DataFrame:
    """Append available data to a Parquet table with exactly-once semantics and return the table."""
    run_available_now(df.writeStream.format("parquet").option("path", path), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_into_table(aggregated_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert a streaming aggregation into ``table`` and return the table.

    Each micro-batch contains the full aggregates for its updated keys, so replays are idempotent.
    """
    run_foreach_batch(
        aggregated_df, table.path, lambda batch_df, _: table.merge(batch_df)
    )
    return table.read()
