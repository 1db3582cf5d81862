"""Run all four pipeline stages as a single resumable job."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from samplelink.operators.stacking import stack
from samplelink.plans.vials import outputs
from samplelink.plans.vials.extracting import vials_database
from samplelink.plans.vials.finishing import vials_deduplicated, vials_final
from samplelink.plans.vials.linking import union_vials, vials_external
from samplelink.sources.csv_tables import CsvOutput, IncompleteOutputError
from samplelink.sources.tables import FolderSource, Source, resolve_table_source, pinned
from samplelink.study import DEFAULT_STUDY, StudyConfig
from samplelink.workspace import (
    is_committed,
    resolve_output_dir,
    read_text_file,
    run_concurrently,
    write_text_file,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, with its outputs and the source tables that no earlier stage reads."""

    name: str
    run: Callable[[], object]
    reads: Sequence[str] = ()
    publishes: Sequence[CsvOutput] = ()
    stores: Sequence[str] = ()

    def is_written(self, spark: SparkSession, output_dir: str) -> bool:
        output_names = [*(output.name for output in self.publishes), *self.stores]
        return all(is_committed(spark, f"{output_dir}/{name}") for name in output_names)


def build_vial_stages(
    spark: SparkSession, source: Source, output_dir: str, study: StudyConfig
) -> list[Stage]:
    """Build the four stages, each reading the previous stage's output from ``output_dir``."""

    def run_link_stage() -> None:
        database_vials = outputs.DATABASE_OUTPUT.read(spark, output_dir)
        external_vials = vials_external(spark, source, output_dir, study=study)
        outputs.COMBINED_OUTPUT.write(
            union_vials(database_vials, external_vials), output_dir
        )

    return [
        Stage(
            "extract",
            lambda: vials_database(spark, source, output_dir, study=study),
            reads=["captures", "captures_2012"],
            publishes=[outputs.DATABASE_OUTPUT],
        ),
        Stage(
            "link",
            run_link_stage,
            reads=[layout.table for layout in study.layouts],
            publishes=[
                outputs.UNMATCHED_OUTPUT,
                outputs.AMBIGUOUS_OUTPUT,
                outputs.EXTERNAL_OUTPUT,
                outputs.COMBINED_OUTPUT,
            ],
        ),
        Stage(
            "deduplicate",
            lambda: vials_deduplicated(
                spark, source, output_dir, input_dir=output_dir, study=study
            ),
            publishes=[outputs.DEDUPLICATED_OUTPUT],
        ),
        Stage(
            "fill_times",
            lambda: vials_final(
                spark, source, output_dir, input_dir=output_dir, study=study
            ),
            publishes=[outputs.FINAL_OUTPUT],
        ),
    ]


def vials_full_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run extract, link, deduplicate and fill_times, and return row counts for their outputs.

    Each stage reads the previous stage's output from ``output_dir``. If that directory contains an
    interrupted run, the job resumes after the last finished stage whose config and source tables
    are unchanged. ``stages`` runs only the named stages, even if already finished. Running a stage
    invalidates all downstream stages, since their outputs become stale. Each database table is
    fetched once, and all stages read the same snapshot.
    """
    resolved_dir, source = resolve_output_dir(spark, output_dir), pinned(
        source, study.years
    )
    all_stages = build_vial_stages(spark, source, resolved_dir, study)
    return stack(
        output.read(spark, resolved_dir).select(
            lit(output.name).alias("output_name"),
            expr("count(*) AS row_count"),
            expr("count(sample_time) AS timed_rows"),
        )
        for stage in run_stages(
            spark, source, resolved_dir, all_stages, repr(study), stages
        )
        for output in stage.publishes
    )


def run_stages(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    stages: Sequence[Stage],
    config_repr: str,
    selected_names: Sequence[str] | None = None,
) -> Sequence[Stage]:
    """Run the selected stages (default: the unfinished ones, else all); return those finished."""
    stage_names = [stage.name for stage in stages]
    if unknown := set(selected_names or ()) - set(stage_names):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {stage_names}")
    fingerprints = _compute_fingerprints(spark, source, stages, config_repr)
    num_finished = _count_finished_stages(spark, output_dir, stages, fingerprints)
    if selected_names is None:
        selected_names = stage_names[num_finished:] or stage_names

    def save_progress(count: int) -> None:
        write_text_file(
            spark,
            f"{output_dir}/_progress.json",
            json.dumps(dict(zip(stage_names[:count], fingerprints))),
        )

    for index, stage in enumerate(stages):
        if stage.name not in selected_names:
            continue
        if index > num_finished:
            raise IncompleteOutputError(
                f"stage {stage.name} needs stage {stage_names[num_finished]} to run first"
            )
        log.info("running stage %s into %s", stage.name, output_dir)
        save_progress(index)
        stage.run()
        num_finished = index + 1
        save_progress(num_finished)
    return stages[:num_finished]


def _compute_fingerprints(
    spark: SparkSession, source: Source, stages: Sequence[Stage], config_repr: str
) -> list[str]:
    """Return a hash per stage of the config and the current state of all its upstream inputs."""

    def get_table_state(table: str) -> str:
        table_source = resolve_table_source(source, table)
        return f"{table_source} {table_source.fingerprint(spark, table)}"

    tables = [table for stage in stages for table in stage.reads]
    # List directories concurrently, but query database tables one at a time.
    file_tables = [
        table
        for table in tables
        if isinstance(resolve_table_source(source, table), FolderSource)
    ]
    table_states = dict(
        zip(
            file_tables,
            run_concurrently(
                spark, *(partial(get_table_state, table) for table in file_tables)
            ),
        )
    )
    digest = sha256(config_repr.encode())
    fingerprints = []
    for stage in stages:
        digest.update(stage.name.encode())
        for table in stage.reads:
            digest.update((table_states.get(table) or get_table_state(table)).encode())
        fingerprints.append(digest.hexdigest())
    return fingerprints


def _count_finished_stages(
    spark: SparkSession,
    output_dir: str,
    stages: Sequence[Stage],
    fingerprints: Sequence[str],
) -> int:
    """Count the leading stages whose saved fingerprints match and whose outputs are committed."""
    try:
        progress = json.loads(read_text_file(spark, f"{output_dir}/_progress.json"))
    except json.JSONDecodeError:
        return 0
    for index, (stage, fingerprint) in enumerate(zip(stages, fingerprints)):
        if progress.get(stage.name) != fingerprint or not stage.is_written(
            spark, output_dir
        ):
            return index
    return len(stages)
