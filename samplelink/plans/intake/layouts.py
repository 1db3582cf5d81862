"""Route raw lab files to their layouts, load the sheet tables and validate the headers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, when

from samplelink.functions.text import clean_field, sql_text
from samplelink.operators.stacking import stack
from samplelink.plans.intake.files import quarantine_rejects
from samplelink.schemas import FULL_SHEET_SCHEMA, SOURCE_SCHEMAS
from samplelink.sources.lab_files import (
    IS_CSV,
    IS_WORKBOOK,
    SAMPLE_HEADERS,
    decode_files,
    get_latest_deliveries,
    named_columns,
    get_readable_deliveries,
    get_sheet_rows,
    drop_valid_raw_fields,
)
from samplelink.sources.tables import (
    InboxSource,
    Source,
    resolve_table_source,
    pinned,
    read_table,
)
from samplelink.study import LAYOUTS, SheetLayout
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table


def get_layout_value(
    layouts: Sequence[SheetLayout], value_fn: Callable[[SheetLayout], Column | str]
) -> Column:
    """Return ``value_fn(layout)`` for the first layout matching a row's ``file_name``, or null."""
    return coalesce(
        *(when(layout.files.fits_name(), value_fn(layout)) for layout in layouts)
    )


def _layout_name(layouts: Sequence[SheetLayout]) -> Column:
    return get_layout_value(layouts, lambda layout: layout.name)


def _decode_layout_files(files: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    read_options = get_layout_value(layouts, lambda layout: layout.files.reading())
    return decode_files(files.filter(_layout_name(layouts).isNotNull()), read_options)


def load_lab_sheets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    layouts: Sequence[SheetLayout] = LAYOUTS,
) -> DataFrame:
    """Build the sheet tables for stage 2 from the raw files and return all their rows.

    A file is assigned to the first layout that matches its name, and only its latest readable
    delivery is loaded. ``sample_id`` is derived from the file name and row number alone, so other
    files never affect it. ``output_dir`` can then be used as the source of the sheet tables.

    The ``deliveries`` table in that directory records the status of every delivery: ``loaded``,
    ``superseded``, ``no_layout``, ``unknown_format``, ``unreadable`` (with the error in
    ``damage``), or ``no_vial_column`` (loaded, but cannot yield any vials). Malformed records go to
    the quarantine table. For an inbox source, the file listing is stored as the ``manifest`` table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    source = pinned(source)
    if isinstance(inbox := resolve_table_source(source, "lab_files"), InboxSource):
        overwrite_table(inbox.manifest(spark), f"{output_path}/manifest")
    files = read_table(spark, source, "lab_files")
    records = quarantine_rejects(
        drop_valid_raw_fields(_decode_layout_files(files, layouts)),
        output_path,
        "lab_sheets",
    )
    deliveries = overwrite_table(
        _summarize_files(files, records, layouts), f"{output_path}/deliveries"
    )
    loaded_files = deliveries.filter("status IN ('loaded', 'no_vial_column')").select(
        "file_id", "layout"
    )
    id_columns = {
        "source_file": col("file_name"),
        "sample_id": expr("shiftrightunsigned(xxhash64(file_name), 2) + source_row"),
    }
    rows = get_sheet_rows(records).join(loaded_files, "file_id").withColumns(id_columns)
    sheets = checkpoint(rows.select("layout", *FULL_SHEET_SCHEMA.names))
    files_by_sample_id = sheets.groupBy("layout", "sample_id").agg(
        collect_set("source_file").alias("files")
    )
    if collision := files_by_sample_id.filter("size(files) > 1").first():
        raise ValueError(
            f"the sample ids of {collision.files} overlap by chance; rename one file"
        )
    for layout in layouts:
        sheet = sheets.filter(col("layout") == layout.name)
        overwrite_table(
            sheet.to(SOURCE_SCHEMAS[layout.table]),
            f"{output_path}/{layout.table}.parquet",
        )
    return sheets


def _summarize_files(
    files: DataFrame, records: DataFrame, layouts: Sequence[SheetLayout]
) -> DataFrame:
    vial_header = named_columns(SAMPLE_HEADERS)["vial_id"].alias("vial_header")
    first_records = records.filter("coalesce(source_row, 1) = 1").select(
        "file_id", "problem", vial_header
    )
    latest_deliveries = get_latest_deliveries(
        get_readable_deliveries(records)
    ).selectExpr("file_id", "true AS is_last")
    status_expr = f"""
        CASE WHEN layout IS NULL THEN 'no_layout'
             WHEN NOT ({IS_WORKBOOK} OR {IS_CSV}) THEN 'unknown_format'
             WHEN problem IS NOT NULL THEN 'unreadable'
             WHEN is_last IS NULL THEN 'superseded'
             WHEN vial_header IS NULL THEN 'no_vial_column'
             ELSE 'loaded' END
    """
    return (
        files.select(
            "file_id", "file_name", "received_at", _layout_name(layouts).alias("layout")
        )
        .join(first_records, "file_id", "left")
        .join(latest_deliveries, "file_id", "left")
        .withColumns({"status": expr(status_expr), "damage": col("problem")})
        .drop("problem", "vial_header", "is_last")
    )


def lab_header_check(
    spark: SparkSession, source: Source, *, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Validate the headers of every readable delivery against the schema of its layout.

    A layout field with no matching column is ``missing``. A column that loading would ignore is
    ``repeated`` if an earlier column maps to the same field, otherwise ``unknown``; ``lost_values``
    is the number of values in that column.
    """
    cell_value = when(expr(IS_WORKBOOK), col("value")).otherwise(clean_field("value"))
    file_columns = (
        _decode_layout_files(read_table(spark, source, "lab_files"), layouts)
        .filter("problem IS NULL")
        .selectExpr(
            "file_id",
            "file_name",
            "source_row",
            "inline_outer(arrays_zip(column_numbers, headers, fields)) "
            "AS (column_number, header, value)",
        )
        .groupBy("file_id", "file_name", "column_number", "header")
        .agg(count(when(col("source_row") > 1, cell_value)).alias("lost_values"))
    )
    layout_metadata = {
        "layout": _layout_name(layouts),
        "wanted": get_layout_value(layouts, _fields),
    }
    file_columns = checkpoint(file_columns).withColumns(layout_metadata)
    file_key = ["file_id", "file_name", "layout"]
    first_matching_column = F.min(
        expr("IF(array_contains(spellings, header), column_number, NULL)")
    )
    field_mapping = (
        file_columns.selectExpr(*file_key, "column_number", "header", "inline(wanted)")
        .groupBy(*file_key, "field_name")
        .agg(first_matching_column.alias("column_number"))
    )
    missing_fields = field_mapping.filter("column_number IS NULL").selectExpr(
        "*", "'missing' AS finding", "0L AS lost_values"
    )
    field_name_expr = "get(filter(wanted, field -> array_contains(field.spellings, header)), 0).field_name"
    unmapped_columns = (
        file_columns.filter("header IS NOT NULL OR lost_values > 0")
        .withColumn("field_name", expr(field_name_expr))
        .join(
            field_mapping.select("file_id", "column_number"),
            ["file_id", "column_number"],
            "left_anti",
        )
        .withColumn("finding", expr("IF(field_name IS NULL, 'unknown', 'repeated')"))
    )
    return stack([missing_fields, unmapped_columns]).select(
        *file_key, "finding", "field_name", "column_number", "header", "lost_values"
    )


def _fields(layout: SheetLayout) -> Column:
    """Return an array of the layout's fields that are read from files, with their header aliases."""
    field_exprs = [
        f"struct('{name}' AS field_name, array({', '.join(map(sql_text, headers))}) AS spellings)"
        for name, headers in layout.files.spellings().items()
        if name in SOURCE_SCHEMAS[layout.table].names
    ]
    return expr(f"array({', '.join(field_exprs)})")
