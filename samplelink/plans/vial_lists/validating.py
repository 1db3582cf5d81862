"""Validate delivered vial lists against the captures that they reference."""

from pyspark.sql import DataFrame, SparkSession

from samplelink.operators.keys import first_per_key, null_safe_join
from samplelink.operators.stacking import stack
from samplelink.schemas import VIAL_COLUMNS
from samplelink.sources.tables import Source, read_table
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table

CAPTURE_TABLES = ("captures", "captures_2012")

_STATUS_SQL = """
    CASE WHEN capture_id IS NULL THEN 'no_capture'
         WHEN table_rank IS NULL THEN 'unknown_capture'
         WHEN subject_id != capture_subject_id THEN 'other_subject'
         WHEN year != capture_year THEN 'other_year'
         ELSE 'ok' END
"""


def validate_vial_records(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivered vial record against its referenced capture and add a ``status``.

    The capture is looked up in the main table, falling back to the 2012 table. A null subject,
    year or date is not a mismatch. The ``ok`` records are written to ``valid_vials``, and the
    others go to the quarantine table with their status.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    captures = stack(
        read_table(spark, source, table).selectExpr(
            "capture_id",
            "subject_id AS capture_subject_id",
            "year(capture_date) AS capture_year",
            f"{rank} AS table_rank",
        )
        for rank, table in enumerate(CAPTURE_TABLES)
    )
    capture_lookup = first_per_key(captures, ["capture_id"], ["table_rank"])
    validated = checkpoint(
        null_safe_join(
            read_table(spark, source, "vial_records"), capture_lookup, ["capture_id"]
        ).selectExpr(
            *VIAL_COLUMNS,
            "capture_subject_id",
            "capture_year",
            f"{_STATUS_SQL} AS status",
        )
    )
    overwrite_table(
        validated.filter("status = 'ok'").select(*VIAL_COLUMNS),
        f"{resolved_dir}/valid_vials",
    )
    overwrite_table(
        validated.filter("status != 'ok'"), f"{resolved_dir}/quarantine/vial_records"
    )
    return validated
