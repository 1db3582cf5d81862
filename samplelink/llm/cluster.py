"""Spark helpers for corpus operators: executor setup, materialization, lookup joins and UDFs."""

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from samplelink.llm.batches import (
    SLICE_BYTES,
    Batches,
    group_batches_by_key,
    slice_by_bytes,
    to_batches,
)
from samplelink.llm.bloom import split_by_bloom_filter
from samplelink.operators.keys import (
    MAX_BROADCAST_BYTES,
    null_safe_join,
    estimate_table_size,
)
from samplelink.operators.stacking import stack
from samplelink.workspace import get_shared_dir, write_bytes

MAX_BROADCAST_ROWS = 500_000

# The executor and Python worker each buffer several batches, which default to up to 64 MB each.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 5 << 20

# Composite key that distinguishes rows with duplicate or null IDs.
ROW_KEY = ["doc_id", "text_hash"]

_initialized_contexts = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
    context = spark.sparkContext
    if context in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _initialized_contexts.add(context)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    path = f"{get_shared_dir(rows.sparkSession)}/table-{uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join wide ``rows`` to a narrow lookup ``table``, which should be cheap to read.

    If the table fits within ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES``, it is broadcast to
    avoid shuffling ``rows``. Otherwise only the rows that pass its Bloom filter are shuffled, with
    the same result. ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``.
    """
    n_rows, n_bytes = estimate_table_size(table)
    if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES:
        return null_safe_join(rows, broadcast(table), keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, keys, n_rows)
    joined_df = null_safe_join(candidates_df, table.hint("merge"), keys, how)
    return (
        stack([joined_df, unmatched_df]) if how in ("left", "left_anti") else joined_df
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    key_cols = col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    return docs.select(struct("*").alias("row"), *key_cols)


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute`` on whole texts, about ``slice_bytes`` per call."""
    prepare_executors(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                compute(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate it in a filter on its result.
    return arrow_udf(process_batch, from_arrow_type(result_type)).asNondeterministic()


def map_partitions(
    rows: DataFrame, compute: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and stream back the resulting rows."""
    prepare_executors(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: to_batches(compute(batches), schema), from_arrow_schema(schema)
    )


def map_groups(
    rows: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    compute: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``compute`` to each group, sorted by ``sort_cols``.

    Groups must be bounded in size. Unlike ``applyInArrow``, this batches small groups together.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sorted_df = rows.repartition(n_partitions, key).sortWithinPartitions(
        key, *sort_cols
    )

    def process_partition(batches: Batches) -> Iterable[tuple]:
        return (
            row
            for group in group_batches_by_key(batches, key)
            for row in compute(group)
        )

    return map_partitions(sorted_df, process_partition, schema)
