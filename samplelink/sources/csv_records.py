"""Parse CSV text into records and fields, including files that are too large for one task.

A quoted line break does not terminate a record, so a task that starts mid-file cannot locate record
boundaries. Spark therefore reads such a file in a single task. This module splits it by byte range
instead, at the cost of a second pass and without shuffling its records:

1. Each task summarizes its split for both possible initial states: inside and outside quotes.
2. A prefix scan over the summaries resolves each split's actual initial quote state and the number
   of preceding records.
3. Each task parses its split into numbered records and their fields. The few records that span a
   split boundary are reassembled from the fragments (edges) saved in the summaries.
"""

from collections.abc import Callable
from functools import partial
from math import ceil, inf
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    every,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from samplelink.sources import csv_tasks, file_tasks
from samplelink.workspace import checkpoint

cloudpickle.register_pickle_by_value(csv_tasks)
cloudpickle.register_pickle_by_value(file_tasks)

# A CSV field is an optional quoted part followed by plain text. A lone CR does not end a record.
# All quantifiers are possessive, which keeps matching linear and avoids overflowing the stack.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"

MAX_WHOLE_BYTES = 16 << 20
MAX_EDGE_BYTES = 64 << 10
SPLITS_PER_TASK = 4

SPLIT_KEY = ["file", "split"]

ArrowTask = Callable[[csv_tasks.Batches], csv_tasks.Batches]


class SplitFiles(NamedTuple):
    """The parsed contents of large CSV files, keyed by a numeric ``file`` ID.

    ``files`` holds each file's ``header`` (null if all its lines are empty) and ``is_utf8``.
    ``records`` holds each data record's ``fields`` and ``source_row``, where the header is row 1.
    """

    files: DataFrame
    records: DataFrame


def parse_csv_records(content: Column) -> Column:
    """Split a small file into records, skipping empty lines. Return null if it is not UTF-8."""
    text = regexp_replace(try_validate_utf8(content.cast("string")), "\\A\ufeff", "")
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def parse_csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(value: Column) -> Column:
        pattern = rf'(?s)\A"({_QUOTED_PATTERN})"?(.*)'
        unescaped = replace(regexp_extract(value, pattern, 1), lit('""'), lit('"'))
        unquoted = concat(unescaped, regexp_extract(value, pattern, 2))
        return when(value.startswith('"'), unquoted).otherwise(value)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    is_plain = ~record.contains('"') & ~record.contains("\r")
    return when(is_plain, split(record, ",")).otherwise(transform(raw_fields, unquote))


def scan_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jconf.filesMaxPartitionBytes()


def max_unsplit_bytes(spark: SparkSession) -> int:
    """Return the size threshold up to which a file is not worth splitting."""
    return min(MAX_WHOLE_BYTES, scan_bytes(spark))


def split_lines(lines: DataFrame) -> SplitFiles:
    """Parse uncompressed CSV files from a text scan that uses LF as its only line separator."""
    spark = lines.sparkSession
    texts = lines.select(
        expr("xxhash64(_metadata.file_path) AS file"),
        expr("_metadata.file_block_start AS split"),
        expr("_metadata.file_size AS file_bytes"),
        expr("CAST(value AS binary) AS text"),
    )
    # Spark sizes splits by the number of cores currently available. Planning the scan once gives
    # both passes the same splits, even if executors are added or removed in between.
    planned_jdf = spark._jsparkSession.createDataFrame(
        texts._jdf.javaRDD(), texts._jdf.schema()
    )
    return _split(DataFrame(planned_jdf, spark), is_scan=True)


def split_values(files: DataFrame, total_bytes: int) -> SplitFiles:
    """Parse CSV files stored in a ``content`` column, repartitioning their splits across tasks."""
    task_bytes = max_unsplit_bytes(files.sparkSession)
    texts = files.select("file", "content").mapInArrow(
        partial(csv_tasks.cut_values, task_bytes // SPLITS_PER_TASK),
        "file long, split long, file_bytes long, text binary",
    )
    num_partitions = max(
        ceil(total_bytes / task_bytes),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return _split(checkpoint(texts.repartition(num_partitions, *SPLIT_KEY)))


def split_located(files: DataFrame, total_bytes: int) -> SplitFiles:
    """Parse CSV files referenced by a ``location`` column, reading them directly in the tasks.

    The byte ranges are also DataFrame rows, so file names never reach the driver and file contents
    never pass through the JVM. Files modified or deleted since they were listed are skipped. A file
    that changes between the two passes raises an error, since its versions would be mixed.
    """
    spark = files.sparkSession
    split_bytes = max_unsplit_bytes(spark)
    byte_ranges = files.selectExpr(
        "file",
        "location",
        "location.length AS file_bytes",
        f"explode(sequence(0L, location.length - 1, {split_bytes}L)) AS split",
    ).withColumn("end", expr(f"least(split + {split_bytes}, file_bytes)"))
    num_partitions = max(
        ceil(total_bytes / scan_bytes(spark)), spark.sparkContext.defaultParallelism
    )

    def map_byte_ranges(
        rows: DataFrame, task: ArrowTask, schema: StructType
    ) -> DataFrame:
        repartitioned = rows.repartition(num_partitions)
        return repartitioned.mapInArrow(
            lambda batches: task(file_tasks.read_ranges(batches)), schema
        )

    return _split(checkpoint(byte_ranges), map_byte_ranges)


def _map_in_arrow(rows: DataFrame, task: ArrowTask, schema: StructType) -> DataFrame:
    return rows.mapInArrow(task, schema)


def _split(
    texts: DataFrame, map_splits: Callable = _map_in_arrow, is_scan: bool = False
) -> SplitFiles:
    """Run both passes. ``map_splits`` applies a task to splits held or referenced by ``texts``."""

    def join_to_texts(splits: DataFrame, how: str) -> DataFrame:
        # Broadcast to preserve a scan's line order; a scan has at most a few splits per task.
        return texts.join(broadcast(splits) if is_scan else splits, SPLIT_KEY, how)

    def summarize_splits(rows: DataFrame, max_edge_bytes: float) -> DataFrame:
        task = partial(csv_tasks.survey, max_edge_bytes)
        return checkpoint(
            map_splits(rows, task, from_arrow_schema(csv_tasks.SPLIT_SUMMARY_SCHEMA))
        )

    summaries = summarize_splits(texts, MAX_EDGE_BYTES)
    splits = _resolve_quote_states(summaries)
    if not (
        long_edge_keys := splits.where("has_long_edge").select(*SPLIT_KEY)
    ).isEmpty():
        recomputed = summarize_splits(join_to_texts(long_edge_keys, "left_semi"), inf)
        splits = _resolve_quote_states(
            summaries.join(long_edge_keys, SPLIT_KEY, "left_anti").unionByName(
                recomputed
            )
        )
    texts_with_state = join_to_texts(
        splits.select(*SPLIT_KEY, "starts_quoted", "rows_before"), "inner"
    )
    interior_records = map_splits(
        texts_with_state, csv_tasks.cut, from_arrow_schema(csv_tasks.RECORD_SCHEMA)
    )
    boundary_records = _merge_boundary_records(splits)
    headers = boundary_records.where("source_row = 1").selectExpr(
        "file", "record AS header"
    )
    files = splits.groupBy("file").agg(every("is_utf8").alias("is_utf8"))
    parsed_boundary_records = boundary_records.where("source_row > 1").withColumn(
        "fields", parse_csv_fields(col("record"))
    )
    records = interior_records.unionByName(parsed_boundary_records.drop("record"))
    return SplitFiles(files.join(headers, "file", "left"), records)


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Select the summary for each split's actual quote state and count the preceding records.

    A split either preserves its initial state, inverts it, or ends in a fixed state regardless. Its
    initial state is therefore the end state of the last fixed-state split, toggled once for each
    inverting split since. If any task detected a file change, all of that file's splits are dropped.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_preceding = f"OVER (PARTITION BY file ORDER BY split {frame})"
    plain_end_state = "if_plain.ends_quoted"
    quoted_end_state = "if_quoted.ends_quoted"
    base_state = f"last(IF({plain_end_state} = {quoted_end_state}, {plain_end_state} != flipped, NULL), true) {over_preceding}"
    return checkpoint(
        summaries.selectExpr(
            "*", "any(is_utf8 IS NULL) OVER (PARTITION BY file) AS has_changed"
        )
        .where("NOT has_changed")
        .selectExpr(
            "*",
            f"count_if({plain_end_state} AND NOT {quoted_end_state}) {over_preceding} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"coalesce({base_state}, false) != flipped AS starts_quoted")
        .selectExpr("*", "IF(starts_quoted, if_quoted, if_plain) AS own")
        .select(
            *SPLIT_KEY, "file_bytes", "line_bytes", "is_utf8", "starts_quoted", "own.*"
        )
        .selectExpr("*", f"coalesce(sum(n_records) {over_preceding}, 0) AS rows_before")
    )


def _merge_boundary_records(splits: DataFrame) -> DataFrame:
    """Reassemble records from the head and tail fragments of the splits."""
    # An unterminated quoted field extends to the end of the file. Each line's size includes an LF,
    # so the file really ends in one only if the remaining byte count is 0, or 3 for a BOM.
    ends_with_line_feed = """
        split = max(split) OVER (PARTITION BY file)
        AND file_bytes - sum(line_bytes) OVER (PARTITION BY file) IN (0, 3)
    """
    fragments = splits.selectExpr(
        "*", f"IF({ends_with_line_feed}, X'0A', X'') AS ending"
    ).selectExpr(
        *SPLIT_KEY,
        "stack(2, rows_before + 1, head, rows_before + n_records + 1, concat(tail, ending)) "
        "AS (source_row, edge)",
    )
    sorted_fragments = sort_array(collect_list(struct("split", "edge"))).edge
    record = array_join(sorted_fragments.cast("array<string>"), "\n").alias("record")
    return fragments.where("edge IS NOT NULL").groupBy("file", "source_row").agg(record)
