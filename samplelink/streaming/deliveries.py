"""Streaming jobs that ingest the vial lists and files delivered by labs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from samplelink.operators.cleaning import normalize_text
from samplelink.operators.deduplication import CONFLICT_COLUMNS
from samplelink.operators.keys import null_safe_join
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.lab_files import (
    DELIVERY_COLUMNS,
    PREFERRED_SHEET,
    SAMPLE_HEADERS,
    FileRules,
    Headers,
    decode_files,
    get_latest_deliveries,
    get_readable_deliveries,
    get_rejected_records,
    get_sheet_rows,
    drop_valid_raw_fields,
)
from samplelink.sources.tables import InboxSource, Source, resolve_table_source
from samplelink.streaming.runner import (
    run_foreach_batch,
    stream_inbox,
    stream_table,
    upsert_into_table,
)
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table


def stream_vial_conflicts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    conflict_on: Sequence[str] = CONFLICT_COLUMNS,
) -> DataFrame:
    """Update the duplicate status of each vial ID as vial lists arrive.

    An ID is in conflict when its records differ on the ``conflict_on`` columns. Comparing the min
    and max is enough to detect this, so the state per ID has a fixed size regardless of row count.
    """
    conflict_values = struct(*conflict_on)
    records_df = normalize_text(
        stream_table(spark, source, "vial_records", files_per_batch)
    )
    status_df = records_df.groupBy("vial_id").agg(
        count("*").alias("record_count"),
        (F.min(conflict_values) != F.max(conflict_values)).alias("problem_duplicate"),
        F.min("capture_id").alias("first_capture_id"),
    )
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/vial_status", ["vial_id"]
    )
    return upsert_into_table(status_df, table)


def stream_lab_file_intake(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    name_part: str = "2010",
    sheet_name: str = PREFERRED_SHEET,
    headers: Headers = SAMPLE_HEADERS,
) -> DataFrame:
    """Ingest lab files as they arrive, replacing all rows from each file's previous version.

    A delivery that is unreadable or older than the stored version replaces nothing. The target
    table keeps a marker row with a null ``source_row`` for every file, so versions with no samples
    are still tracked. Corrupt files and records are written to a quarantine table. The source can
    be a table or an ``InboxSource``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    rules = FileRules(sheet_name=sheet_name, headers=headers)
    if isinstance(inbox := resolve_table_source(source, "lab_files"), InboxSource):
        files_df = stream_inbox(spark, inbox, f"{base_dir}/received", files_per_batch)
    else:
        files_df = stream_table(spark, source, "lab_files", files_per_batch)
    table = KeyedTable(spark, f"{base_dir}/current_samples", ["file_name"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = checkpoint(
            drop_valid_raw_fields(decode_files(batch_df, rules.reading()))
        )
        overwrite_table(
            get_rejected_records(records_df),
            f"{base_dir}/streamed_quarantine/batch={batch_id}",
        )
        incoming_df = get_readable_deliveries(records_df)
        versions_df = incoming_df
        if table.exists():
            file_names_df = incoming_df.select("file_name").distinct()
            existing_df = (
                table.read().filter("source_row IS NULL").select(*DELIVERY_COLUMNS)
            )
            versions_df = incoming_df.union(
                null_safe_join(existing_df, file_names_df, ["file_name"], "left_semi")
            )
        updates_df = get_sheet_rows(records_df).unionByName(
            incoming_df, allowMissingColumns=True
        )
        table.merge(
            updates_df.join(get_latest_deliveries(versions_df), "file_id", "left_semi")
        )

    run_foreach_batch(
        files_df.filter(col("file_name").contains(name_part)), table.path, upsert_batch
    )
    return (
        table.read().filter("source_row IS NOT NULL").drop("received_at", "sheet_year")
    )
