"""Deduplication, time backfill, CSV export and upsert for delivered vial lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from samplelink.operators.cleaning import backfill_times
from samplelink.operators.deduplication import CONFLICT_COLUMNS, deduplicate
from samplelink.operators.keys import descending_time_key
from samplelink.operators.stacking import stack
from samplelink.schemas import FLAGGED_VIALS_SCHEMA, VIAL_COLUMNS, VIALS_SCHEMA
from samplelink.sources.csv_tables import CsvOutput, write_csv
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.workspace import resolve_output_dir, overwrite_table

# The null representation of each CSV dialect.
NULL_TEXT_BY_DIALECT = {"empty": "", "na": "NA"}

# Latest delivery first; the other columns are only tie-breakers.
RECORD_ORDER = (
    descending_time_key("delivered_at"),
    "vial_id",
    "sample_time",
    "year",
    "subject_id",
    "comments",
)


def _read_vials(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "vial_records").drop("delivered_at")


def deduplicate_vial_records(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    conflict_on: Sequence[str] = CONFLICT_COLUMNS,
) -> DataFrame:
    """Write a vial list with non-conflicting duplicates removed and conflicting ones flagged.

    Records with the same vial id conflict if they differ in any ``conflict_on`` column.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    output = CsvOutput("vial_records_deduplicated", FLAGGED_VIALS_SCHEMA)
    output.write(
        deduplicate(_read_vials(spark, pinned(source)), conflict_on), resolved_dir
    )
    return output.read(spark, resolved_dir)


def backfill_vial_records(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a vial list with missing times inferred from comments and flagged as inferred."""
    vials = backfill_times(_read_vials(spark, source))
    write_csv(vials, f"{resolve_output_dir(spark, output_dir)}/vial_records_filled")
    return vials


def vial_csv_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a vial list as CSV in each dialect, and read it back as a consumer would.

    Only padding and null representations may differ from what was written.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    vials = _read_vials(spark, source)
    round_trip_dfs = []
    for dialect, null_text in NULL_TEXT_BY_DIALECT.items():
        output = CsvOutput(f"vial_records_{dialect}", VIALS_SCHEMA, null_text)
        output.write(vials, resolved_dir)
        round_trip_dfs.append(
            output.read(spark, resolved_dir).select(lit(dialect).alias("dialect"), "*")
        )
    return stack(round_trip_dfs)


def vial_records_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into the vial register, keeping the latest record per capture and vial number.

    Deliveries may arrive out of order or more than once. Rows without a capture id or vial number
    go to a quarantine table. Returns the updated register.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    rejection_reason_sql = """
        CASE WHEN capture_id IS NULL THEN 'no_capture_id'
             WHEN vial_number IS NULL THEN 'no_vial_number' END
    """
    records = read_table(spark, source, "vial_records").withColumn(
        "reason", expr(rejection_reason_sql)
    )
    register_table = KeyedTable(
        spark, f"{resolved_dir}/vial_register", ["capture_id", "vial_number"]
    )
    quarantine_path = (
        f"{resolved_dir}/rejected_vial_records/merge={register_table.version() + 1}"
    )
    overwrite_table(records.filter("reason IS NOT NULL"), quarantine_path)
    register_table.merge_first(
        records.filter("reason IS NULL").drop("reason"), RECORD_ORDER
    )
    return register_table.read().select(*VIAL_COLUMNS)
