"""Read and write UTF-8 CSV with headers, preserving commas, quotes, newlines and backslashes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    get,
    lit,
    lower,
    posexplode_outer,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructType

from samplelink.functions.text import clean_field
from samplelink.sources.csv_records import (
    parse_csv_fields,
    max_unsplit_bytes,
    scan_bytes,
    split_lines,
    parse_csv_records,
)
from samplelink.workspace import SUCCESS_MARKER_OPTIONS, is_committed, get_total_bytes

# Splitting a file requires a second pass, so keep each file small enough for one task.
RECORDS_PER_FILE = 2_000_000

# Extensions that Hadoop treats as compressed. The uncompressed size is not known in advance.
COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|lz4|snappy|zstd?)\z"


class IncompleteOutputError(RuntimeError):
    """Raised when an output that a job depends on is missing or only partially written."""


def write_csv(rows: DataFrame, path: str, null_text: str = "") -> None:
    """Overwrite the directory ``path`` with CSV files that have headers and doubled quotes."""
    rows.write.options(
        maxRecordsPerFile=RECORDS_PER_FILE, **SUCCESS_MARKER_OPTIONS
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        nullValue=null_text,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, null_text: str = ""
) -> DataFrame:
    """Read CSV files whose header must match the columns of ``schema``, in order.

    Spaces and tabs are trimmed from all fields, quoted or not; values that are then empty or equal
    to ``null_text`` become null. Records end with LF or CRLF, and quoted line breaks are preserved
    exactly. A header mismatch, wrong field count or non-UTF-8 encoding raises an error.

    Large files are read in parallel, with the same result as a single-task read. Compressed files
    are streamed.
    """
    is_large = _file_larger_than(max_unsplit_bytes(spark)) | col(
        "_metadata.file_name"
    ).rlike(COMPRESSED_SUFFIX_PATTERN)
    # Both filters prune files by metadata without opening them.
    small_files = spark.read.text(path, wholetext=True).filter(~is_large)
    lines = spark.read.text(path, lineSep="\n").filter(is_large)
    encoding_error = raise_error(f"a CSV file at {path} is not UTF-8")
    exploded_records = posexplode_outer(
        coalesce(parse_csv_records(col("value")), encoding_error)
    )
    records = _parse_records(
        small_files.select(exploded_records).selectExpr(
            "pos + 1L AS source_row", "col AS record"
        )
    )
    if not lines.isEmpty():
        large_files, data_records = split_lines(lines)
        header = when(col("is_utf8"), col("header")).otherwise(encoding_error)
        headers = large_files.select(lit(1).alias("source_row"), header.alias("record"))
        records = records.union(_parse_records(headers)).union(
            data_records.drop("file")
        )
    return _cast_to_schema(_validate_fields(records, schema.names), schema, null_text)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, null_text: str = ""
) -> DataFrame:
    """Read a directory written by ``write_csv``, falling back to ``read_csv`` for oversized files.

    These files rarely need splitting, and Spark's built-in reader returns the same rows faster.
    """
    max_file_bytes = 2 * scan_bytes(spark)
    if get_total_bytes(spark, path) > max_file_bytes:
        if (
            not spark.read.text(path)
            .filter(_file_larger_than(max_file_bytes))
            .isEmpty()
        ):
            return read_csv(spark, path, schema, null_text)
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in schema.names),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
    )
    return _cast_to_schema(raw_df, schema, null_text)


def _file_larger_than(size_bytes: int) -> Column:
    return col("_metadata.file_size") > size_bytes


def _parse_records(records: DataFrame) -> DataFrame:
    # Use a generator expression so the optimizer does not reparse the record for each reference.
    fields = explode_outer(array(parse_csv_fields(col("record")))).alias("fields")
    return records.dropna().select("source_row", fields)


def _validate_fields(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Validate headers and field counts, and return the data rows as string columns."""
    expected_header = lit([name.lower() for name in column_names])
    columns = [get("fields", index) for index in range(len(column_names))]
    has_expected_count = size("fields") == len(column_names)
    is_valid_header = has_expected_count & (
        array(*map(lower, columns)) == expected_header
    )
    header = array_join("fields", ",")
    header_error = concat(
        lit(f"CSV header does not conform to {column_names}: "), header
    )
    field_count_error = format_string(
        f"record %d does not have {len(column_names)} fields", "source_row"
    )
    is_data_row = when(
        col("source_row") == 1, assert_true(is_valid_header, header_error).isNotNull()
    ).otherwise(assert_true(has_expected_count, field_count_error).isNull())
    return records.filter(is_data_row).select(columns).toDF(*column_names)


def _cast_to_schema(raw_df: DataFrame, schema: StructType, null_text: str) -> DataFrame:
    return raw_df.select(
        [
            clean_field(field.name, null_text).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


@dataclass(frozen=True)
class CsvOutput:
    """An output table stored as CSV in the ``name`` subdirectory of a run's output directory."""

    name: str
    schema: StructType
    null_text: str = ""

    def write(self, rows: DataFrame, output_dir: str) -> None:
        write_csv(
            rows.selectExpr(*self.schema.names),
            f"{output_dir}/{self.name}",
            self.null_text,
        )

    def is_finished(self, spark: SparkSession, output_dir: str) -> bool:
        return is_committed(spark, f"{output_dir}/{self.name}")

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        if not self.is_finished(spark, output_dir):
            raise IncompleteOutputError(
                f"{output_dir} holds no finished output {self.name}"
            )
        return read_written_csv(
            spark, f"{output_dir}/{self.name}", self.schema, self.null_text
        )
