"""Ingest the workbooks and CSV files delivered by labs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from samplelink.functions.numbers import whole_number
from samplelink.operators.keys import null_safe_join
from samplelink.schemas import TEXT, VIAL_COLUMNS, VIALS_SCHEMA, WORKBOOK_SAMPLES_SCHEMA
from samplelink.sources.lab_files import (
    DELIVERY_COLUMNS,
    PREFERRED_SHEET,
    SAMPLE_HEADERS,
    FileRules,
    Headers,
    decode_csv_files,
    decode_files,
    decode_workbooks,
    get_latest_deliveries,
    named_columns,
    reading,
    get_rejected_records,
    get_sheet_rows,
    drop_valid_raw_fields,
)
from samplelink.sources.listing import content_digest
from samplelink.sources.tables import Source, read_table
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table


def quarantine_rejects(
    records: DataFrame, output_path: str, table_name: str
) -> DataFrame:
    """Write the malformed records to ``quarantine/<table_name>`` and return all ``records``.

    The records are checkpointed so that they are decoded only once.
    """
    records = checkpoint(records)
    overwrite_table(
        get_rejected_records(records), f"{output_path}/quarantine/{table_name}"
    )
    return records


def ingest_workbook_cells(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    sheet_name: str = PREFERRED_SHEET,
) -> DataFrame:
    """Decode every workbook into its non-empty cells below the header row, regardless of layout.

    Reads the sheet ``sheet_name`` if it exists, otherwise the first sheet. Numbers and dates keep
    their stored representation. Unreadable workbooks go to the quarantine table.
    """
    records = decode_workbooks(
        read_table(spark, source, "lab_files"), reading({}, sheet_name)
    )
    return (
        quarantine_rejects(records, resolve_output_dir(spark, output_dir), "workbooks")
        .filter("source_row > 1")
        .selectExpr(
            "file_id",
            "sheet_name",
            "source_row",
            "inline(arrays_zip(column_numbers, headers, fields)) "
            "AS (column_number, header, cell_value)",
        )
    )


def ingest_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    sheet_name: str = PREFERRED_SHEET,
    headers: Headers = SAMPLE_HEADERS,
) -> DataFrame:
    """Load the workbooks of all layouts into one typed sample table with lineage columns.

    Columns are matched by header. Unreadable workbooks go to the quarantine table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    rules = FileRules(sheet_name=sheet_name, headers=headers)
    records = decode_workbooks(read_table(spark, source, "lab_files"), rules.reading())
    samples = get_sheet_rows(
        quarantine_rejects(drop_valid_raw_fields(records), output_path, "workbooks")
    )
    return overwrite_table(
        samples.to(WORKBOOK_SAMPLES_SCHEMA), f"{output_path}/workbook_samples"
    )


def ingest_file_set(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    name_part: str = "2010",
    sheet_name: str = PREFERRED_SHEET,
    headers: Headers = SAMPLE_HEADERS,
) -> DataFrame:
    """Union the samples of all workbooks and CSV files whose name contains ``name_part``.

    Each file's columns are matched by its own header. Unreadable files, and CSV records whose field
    count differs from the header's, go to the quarantine table.
    """
    files = read_table(spark, source, "lab_files").filter(
        col("file_name").contains(name_part)
    )
    rules = FileRules(sheet_name=sheet_name, headers=headers)
    records = drop_valid_raw_fields(decode_files(files, rules.reading()))
    records = quarantine_rejects(
        records, resolve_output_dir(spark, output_dir), "file_set"
    )
    return get_sheet_rows(records).drop("received_at", "sheet_year")


def ingest_vial_csv(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    prefix: str = "vials",
) -> DataFrame:
    """Read the vial lists from CSV files named ``prefix...`` and assign each record a ``status``.

    The ``ok`` records are stored as a table. Records with status ``field_count`` or ``bad_number``
    go to the quarantine table with their raw values. Unreadable files are also quarantined.
    """
    output_path = resolve_output_dir(spark, output_dir)
    files = read_table(spark, source, "lab_files").filter(
        FileRules(re.escape(prefix)).fits_name()
    )
    headers = {f"{name}_text": [name] for name in VIAL_COLUMNS}
    records = decode_csv_files(files, reading(headers)).filter("NOT source_row <=> 1")
    text_records = records.withColumns(named_columns(headers))
    numeric_fields = [field for field in VIALS_SCHEMA if field.dataType != TEXT]
    typed_columns = {name: col(f"{name}_text") for name in VIAL_COLUMNS}
    typed_columns |= {
        field.name: whole_number(typed_columns[field.name], field.dataType)
        for field in numeric_fields
    }
    cast_failed_expr = " OR ".join(
        f"{field.name} IS NULL AND {field.name}_text IS NOT NULL"
        for field in numeric_fields
    )
    validated_records = text_records.withColumns(typed_columns).selectExpr(
        "file_id",
        "file_name",
        "source_row",
        "fields",
        f"coalesce(problem, IF({cast_failed_expr}, 'bad_number', NULL)) AS problem",
        *VIAL_COLUMNS,
    )
    vials = (
        quarantine_rejects(validated_records, output_path, "vial_lists")
        .filter("source_row IS NOT NULL")
        .selectExpr(
            "file_id", "source_row", "coalesce(problem, 'ok') AS status", *VIAL_COLUMNS
        )
    )
    overwrite_table(
        vials.filter("status = 'ok'").drop("status"), f"{output_path}/delivered_vials"
    )
    return vials


def lab_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the readability, headers and row count of every delivery before loading.

    ``first_copy_id`` identifies the first delivery with identical content, compared by SHA-256.
    ``is_latest`` flags the latest delivery of each file name.
    """
    files = read_table(spark, source, "lab_files")
    file_stats = (
        decode_files(files, reading({}))
        .groupBy("file_id")
        .agg(
            expr("IF(count(source_row) > 0, 'readable', 'unreadable') AS status"),
            expr("max(IF(source_row = 1, array_join(headers, '|'), NULL)) AS headers"),
            expr("nullif(count(source_row), 0) - 1 AS data_rows"),
        )
    )
    digest = content_digest(files).alias("digest")
    digests = checkpoint(files.select("file_id", "file_name", digest))
    first_copies = (
        digests.dropna().groupBy("digest").agg(F.min("file_id").alias("first_copy_id"))
    )
    latest_deliveries = get_latest_deliveries(
        files.select(*DELIVERY_COLUMNS)
    ).selectExpr("file_id", "true AS is_latest")
    return (
        null_safe_join(digests, first_copies, ["digest"])
        .join(file_stats, "file_id", "left")
        .join(latest_deliveries, "file_id", "left")
        .fillna({"status": "skipped", "is_latest": False})
        .select(
            "file_id",
            "file_name",
            "status",
            "headers",
            "data_rows",
            "first_copy_id",
            "is_latest",
        )
    )
