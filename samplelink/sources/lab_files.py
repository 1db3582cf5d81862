"""Decode raw workbooks and CSV files, stored as bytes in a table, into records.

Both formats produce ``RECORD_SCHEMA`` rows. A readable file has a header row, with ``source_row``
1, and one row per data record. An unreadable file has a single row with a null ``source_row``.
``problem`` describes the error in a file or record; corrupt input never fails a job.

``fields`` holds a record's raw values, each with a corresponding entry in ``column_numbers`` and
``headers``; empty workbook cells are omitted. ``named`` holds the values of the requested columns,
whose positions are resolved once per file.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    expr,
    get,
    length,
    lit,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplelink.functions.dates import sheet_date
from samplelink.functions.numbers import decimal_number, whole_number
from samplelink.functions.text import clean_field, sql_text
from samplelink.operators.keys import (
    MAX_BROADCAST_BYTES,
    first_per_key,
    null_safe_join,
    estimate_table_size,
    descending_time_key,
)
from samplelink.sources import xlsx
from samplelink.sources.csv_records import (
    SplitFiles,
    parse_csv_fields,
    max_unsplit_bytes,
    split_located,
    split_values,
    parse_csv_records,
)
from samplelink.workspace import checkpoint

cloudpickle.register_pickle_by_value(xlsx)

DELIVERY_COLUMNS = ("file_id", "file_name", "received_at")
RECORD_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, sheet_name string, "
    "source_row int, column_numbers array<int>, headers array<string>, fields array<string>, "
    "named array<string>, problem string"
)
_FILE_COLUMNS = (*DELIVERY_COLUMNS, "headers", "wanted", "damage")
IS_WORKBOOK = "endswith(file_name, '.xlsx')"
IS_CSV = "endswith(file_name, '.csv')"

Headers = Mapping[str, Sequence[str]]

PREFERRED_SHEET = "Updated Data"

# Header aliases for each sample column across the lab's layouts.
SAMPLE_HEADERS = {
    "grid": ("Grid",),
    "sample_date": ("Trapping Date", "Date"),
    "obs": ("Obs",),
    "tag_left": ("TagLft", "Tag L", "Taglft"),
    "tag_right": ("TagRt", "Tag R", "Tagrt"),
    "vial_id": ("Vial ID", "Lab Vial ID", "Vial"),
    "raw_time": ("Vial Time", "Time", "VialTime.24h", "Ptime"),
    "comments": ("Trap comments", "Comments"),
    "locx": ("LocX",),
    "locy": ("LocY",),
    "weight": ("SqWt",),
    "sheet_year": ("Year",),
}


@dataclass(frozen=True)
class FileRules:
    """Rules for matching and reading the raw files of a layout.

    ``name_pattern`` is a regular expression matched at the start of the file's base name.
    ``sheet_name`` is read if a workbook has it, otherwise the first sheet is. ``headers`` overrides
    the default header aliases for the given columns.
    """

    name_pattern: str = ""
    sheet_name: str = PREFERRED_SHEET
    headers: Headers = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(set(self.headers) - set(SAMPLE_HEADERS)):
            raise ValueError(
                f"no sheet has the columns {unknown}; choose from {[*SAMPLE_HEADERS]}"
            )

    def fits_name(self) -> Column:
        return substring_index("file_name", "/", -1).rlike(
            rf"\A(?:{self.name_pattern})"
        )

    def spellings(self) -> Headers:
        return SAMPLE_HEADERS | dict(self.headers)

    def reading(self) -> Column:
        return reading(self.spellings(), self.sheet_name)


def reading(headers: Headers, sheet_name: str = PREFERRED_SHEET) -> Column:
    """Build the decoders' read options as a struct column, so that they can vary per file."""
    aliases_sql = ", ".join(
        f"array({', '.join(map(sql_text, aliases))})" for aliases in headers.values()
    )
    return expr(
        f"struct({sql_text(sheet_name)} AS sheet_name, "
        f"CAST(array({aliases_sql}) AS array<array<string>>) AS spellings)"
    )


def decode_files(files_df: DataFrame, read_options: Column) -> DataFrame:
    """Decode all workbooks and CSV files in ``files_df`` into records."""
    return decode_workbooks(files_df, read_options).unionByName(
        decode_csv_files(files_df, read_options)
    )


def decode_workbooks(files_df: DataFrame, read_options: Column) -> DataFrame:
    """Decode one sheet of each workbook into records."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    decode = partial(xlsx.decode_batches, schema=to_arrow_schema(schema))
    return (
        _filter_and_repartition(files_df, IS_WORKBOOK)
        .withColumn("reading", read_options)
        .mapInArrow(decode, schema)
    )


def decode_csv_files(files_df: DataFrame, read_options: Column) -> DataFrame:
    """Decode each UTF-8 CSV file into records. Empty lines are skipped and not counted.

    A small file is decoded by the task that reads it. A large file is split across many tasks, with
    identical results, whether the table holds its ``content`` or only its ``location``.
    """
    files_df = files_df.where(IS_CSV)
    if "location" in files_df.columns:
        file_size = col("location.length")
        split_fn = split_located
        is_large = file_size.isNotNull()
    else:
        file_size = expr("coalesce(length(content), 0)")
        split_fn = split_values
        is_large = file_size > max_unsplit_bytes(files_df.sparkSession)
    large_df = files_df.where(is_large).withColumn("file", col("file_id"))
    if not (total_bytes := large_df.agg(F.sum(file_size)).first()[0]):
        return _build_csv_records(_parse_small_files(files_df, read_options))
    split_files = split_fn(large_df, total_bytes)
    split_files = split_files._replace(
        files=large_df.select(*DELIVERY_COLUMNS, "file").join(
            split_files.files, "file", "left"
        )
    )
    lines_df = _parse_small_files(files_df.where(~is_large), read_options).unionByName(
        _parse_large_files(split_files, read_options)
    )
    return _build_csv_records(lines_df)


def _parse_small_files(files_df: DataFrame, read_options: Column) -> DataFrame:
    lines = parse_csv_records(col("content")).alias("lines")
    files_df = (
        _filter_and_repartition(files_df, IS_CSV)
        .select(*DELIVERY_COLUMNS, length("content").alias("bytes"), lines)
        .withColumn("header", get("lines", 0))
        .withColumn("is_utf8", expr("IF(bytes > 0, lines IS NOT NULL, NULL)"))
    )
    exploded_df = _with_headers(files_df, read_options).selectExpr(
        *_FILE_COLUMNS, "posexplode_outer(lines) AS (position, line)"
    )
    return exploded_df.withColumn("fields", parse_csv_fields(col("line"))).drop("line")


def _parse_large_files(split_files: SplitFiles, read_options: Column) -> DataFrame:
    files_df = checkpoint(_with_headers(split_files.files, read_options))
    valid_files_df = files_df.where("is_utf8").select("file", *_FILE_COLUMNS)
    _, size_bytes = estimate_table_size(valid_files_df)
    valid_files_df = (
        broadcast(valid_files_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else valid_files_df
    )
    records_df = null_safe_join(
        split_files.records, valid_files_df, ["file"], "inner"
    ).selectExpr(*_FILE_COLUMNS, "int(source_row - 1) AS position", "fields")
    header_fields = parse_csv_fields(expr("IF(is_utf8, header, NULL)"))
    return records_df.union(files_df.select(*_FILE_COLUMNS, lit(0), header_fields))


def _with_headers(files_df: DataFrame, read_options: Column) -> DataFrame:
    """Derive each file's headers, column positions and error from ``header`` and ``is_utf8``."""

    def find_first_position(aliases: Column) -> Column:
        positions = transform(aliases, lambda header: array_position("headers", header))
        return array_min(array_remove(positions, 0)).cast("int")

    headers = parse_csv_fields(expr("coalesce(header, '')"))
    return files_df.withColumns(
        {
            "headers": transform(
                headers, lambda header: clean_field(header, null_text="")
            ),
            "damage": expr(
                "CASE WHEN is_utf8 IS NULL THEN 'no_content' WHEN NOT is_utf8 THEN 'not_utf8' END"
            ),
        }
    ).withColumn("wanted", transform(read_options["spellings"], find_first_position))


def _build_csv_records(lines_df: DataFrame) -> DataFrame:
    named_values = transform(
        "wanted", lambda position: clean_field(try_element_at("fields", position))
    )
    is_complete = expr("size(fields) = size(headers)")
    return lines_df.withColumn("named", when(is_complete, named_values)).selectExpr(
        *DELIVERY_COLUMNS,
        "CAST(NULL AS string) AS sheet_name",
        "IF(damage IS NULL, coalesce(position, 0) + 1, NULL) AS source_row",
        "transform(fields, (field, place) -> place + 1) AS column_numbers",
        "IF(damage IS NULL, headers, NULL) AS headers",
        "fields",
        "named",
        "IF(position > 0 AND size(fields) != size(headers), 'field_count', damage) AS problem",
    )


def _filter_and_repartition(files_df: DataFrame, condition: str) -> DataFrame:
    """Filter files by ``condition`` and repartition them unless they are already well distributed.

    Decoding costs far more than reading, and one Parquet file can hold all the files in one row
    group. Even then a scan has one split per core, so only a much higher partition count indicates
    real parallelism. Inbox files were already repartitioned before they were read.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    filtered_df = files_df.where(condition).select(*DELIVERY_COLUMNS, "content")
    is_distributed = (
        "location" in files_df.columns
        or filtered_df.rdd.getNumPartitions() > 4 * num_cores
        or len(files_df.inputFiles()) >= num_cores
    )
    return (
        filtered_df if is_distributed else filtered_df.repartition(num_cores, "file_id")
    )


def drop_valid_raw_fields(records_df: DataFrame) -> DataFrame:
    """Prune records for storage to what ``get_sheet_rows`` and ``get_rejected_records`` need."""
    fields_expr = "IF(problem IS NULL, NULL, fields) AS fields"
    return records_df.selectExpr(
        *DELIVERY_COLUMNS, "source_row", fields_expr, "named", "problem"
    )


def named_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map ``names``, in the order requested at read time, to their string values in ``named``."""
    return {name: expr(f"named[{position}]") for position, name in enumerate(names)}


def get_sheet_rows(records_df: DataFrame) -> DataFrame:
    """Return the valid data rows, with lab sheet columns, of records read using ``FileRules``."""
    typed_columns = {
        "sample_date": sheet_date("sample_date"),
        "weight": decimal_number("weight"),
        "sheet_year": whole_number("sheet_year"),
    }
    valid_df = records_df.where("source_row > 1 AND problem IS NULL")
    named_df = valid_df.withColumns(named_columns(SAMPLE_HEADERS))
    return named_df.withColumns(typed_columns).selectExpr(
        *DELIVERY_COLUMNS, "source_row", *SAMPLE_HEADERS
    )


def get_readable_deliveries(records_df: DataFrame) -> DataFrame:
    return records_df.where("source_row = 1").select(*DELIVERY_COLUMNS)


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by the highest id."""
    return first_per_key(
        deliveries_df, ["file_name"], [descending_time_key("received_at"), "~file_id"]
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the unreadable files and invalid records, with the reason and the raw fields."""
    return records_df.where("problem IS NOT NULL").selectExpr(
        "file_id", "file_name", "source_row", "problem AS reason", "fields"
    )
