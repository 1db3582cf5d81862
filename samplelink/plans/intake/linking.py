"""Build linked vials directly from raw lab files, without prebuilt sheet tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from samplelink.operators.linkage import Linker
from samplelink.plans.intake.files import ingest_file_set
from samplelink.plans.intake.layouts import load_lab_sheets
from samplelink.plans.sheets.standardizing import standardize_sheet
from samplelink.plans.vials import outputs
from samplelink.plans.vials.full_run import Stage, run_stages, build_vial_stages
from samplelink.plans.vials.linking import (
    get_ambiguous_candidates,
    build_linked_vials,
    filter_unmatched,
    vials_external,
)
from samplelink.schemas import SAMPLE_COLUMNS
from samplelink.sources.csv_tables import write_csv
from samplelink.sources.tables import Source, resolve_table_source, pinned, read_table
from samplelink.study import (
    LAYOUT_2010,
    DEFAULT_STUDY,
    SheetLayout,
    StudyConfig,
    get_rules_by_layout,
)
from samplelink.workspace import resolve_output_dir, overwrite_table


def vials_from_lab_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    name_part: str = "2010",
    layout: SheetLayout = LAYOUT_2010,
) -> DataFrame:
    """Read every delivery whose name contains ``name_part`` and link its samples using ``layout``.

    Publishes the linked vials, the reports on unmatched and ambiguous samples, and the quarantine
    table. Samples are keyed by ``file_id`` and ``source_row``; ids are kept as entered.
    """
    output_path = resolve_output_dir(spark, output_dir)
    sample_key = ("file_id", "source_row")
    columns = [*sample_key, *(name for name in SAMPLE_COLUMNS if name != "sample_id")]
    read_options = {
        "sheet_name": layout.files.sheet_name,
        "headers": layout.files.headers,
    }
    sheet = ingest_file_set(
        spark, source, output_path, name_part=name_part, **read_options
    )
    samples = standardize_sheet(sheet, layout).filter("is_due").selectExpr(*columns)
    linker = Linker(
        read_table(spark, pinned(source), "captures"),
        get_rules_by_layout([layout]),
        sample_key,
    )
    decisions = linker.decide(samples)
    ambiguous_candidates = get_ambiguous_candidates(linker, decisions).selectExpr(
        *columns, "capture_id", "subject_id"
    )
    write_csv(
        filter_unmatched(decisions).selectExpr(*columns),
        f"{output_path}/files_unmatched",
        "NA",
    )
    write_csv(ambiguous_candidates, f"{output_path}/files_ambiguous", "NA")
    vials = build_linked_vials(linker, decisions, [layout], sample_key)
    return overwrite_table(vials, f"{output_path}/files_vials")


def vials_external_from_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run stage 2 directly on the raw files of all layouts: load, link, report and publish."""
    output_path = resolve_output_dir(spark, output_dir)
    load_lab_sheets(spark, source, output_path, layouts=study.layouts)
    table_sources = {layout.table: output_path for layout in study.layouts}
    table_sources["captures"] = resolve_table_source(source, "captures")
    return vials_external(spark, table_sources, output_path, study=study)


def vials_final_from_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run the full pipeline, from the capture tables and raw lab files to all seven outputs.

    This is ``vials_full_run`` with ``load_lab_sheets`` as an extra stage, so the output directory
    also records the status of every delivery. An interrupted run resumes after the last completed
    stage whose inputs are unchanged. Returns the final vial table.
    """
    output_path, source = resolve_output_dir(spark, output_dir), pinned(
        source, study.years
    )
    sheet_tables = [layout.table for layout in study.layouts]
    input_sources = {
        table: resolve_table_source(source, table)
        for table in ("captures", "captures_2012", "lab_files")
    }
    load_stage = Stage(
        "load",
        lambda: load_lab_sheets(
            spark, input_sources, output_path, layouts=study.layouts
        ),
        reads=["lab_files"],
        stores=["deliveries", *(f"{table}.parquet" for table in sheet_tables)],
    )
    extract_stage, link_stage, *downstream_stages = build_vial_stages(
        spark,
        input_sources | dict.fromkeys(sheet_tables, output_path),
        output_path,
        study,
    )
    stages = [
        extract_stage,
        load_stage,
        replace(link_stage, reads=[]),
        *downstream_stages,
    ]
    run_stages(spark, input_sources, output_path, stages, repr(study))
    return outputs.FINAL_OUTPUT.read(spark, output_path)
