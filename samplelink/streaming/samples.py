"""Streaming jobs that link newly entered lab samples to captures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from samplelink.functions.dates import in_years
from samplelink.operators.keys import skew_join, prefilter
from samplelink.operators.linkage import (
    DECISION_COLUMNS,
    Linker,
    get_linkable_captures,
    filter_to_sample_days,
)
from samplelink.operators.stacking import stack
from samplelink.plans.sheets.standardizing import standardize_sheet
from samplelink.plans.vials import outputs
from samplelink.plans.vials.linking import get_ambiguous_candidates, filter_unmatched
from samplelink.schemas import SAMPLE_COLUMNS
from samplelink.sources.csv_tables import write_csv
from samplelink.sources.tables import Source, read_table
from samplelink.streaming.runner import run_foreach_batch, stream_table
from samplelink.study import (
    LAYOUT_2009_2011,
    LAYOUT_2010,
    SheetLayout,
    get_rules_by_layout,
)
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table


def _stream_samples(
    spark: SparkSession,
    source: Source,
    layout: SheetLayout,
    files_per_batch: int | None,
) -> DataFrame:
    sheet_df = stream_table(spark, source, layout.table, files_per_batch)
    return (
        standardize_sheet(sheet_df, layout).filter("is_due").selectExpr(*SAMPLE_COLUMNS)
    )


def _collect_distinct_dates(rows: DataFrame, layout: SheetLayout) -> list[date]:
    """Collect the distinct sample dates within the layout's years (at most 366 per year)."""
    dates_df = (
        rows.filter(in_years("sample_date", layout.rules.years))
        .select("sample_date")
        .distinct()
    )
    return sorted(sample_date for (sample_date,) in dates_df.collect())


def stream_link_samples(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    layout: SheetLayout = LAYOUT_2009_2011,
) -> DataFrame:
    """Link new samples to the stored captures, appending to the link decisions and reports.

    Each micro-batch is linked only against captures with the same grid and date. Output is
    partitioned by batch ID, so a replay after a restart overwrites the same partitions.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    decisions_path = f"{base_dir}/streamed_decisions"
    captures_df = read_table(spark, source, "captures")

    def link_batch(samples_df: DataFrame, batch_id: int) -> None:
        candidates_df = captures_df.filter(
            col("capture_date").isin(_collect_distinct_dates(samples_df, layout))
        )
        linker = Linker(
            checkpoint(filter_to_sample_days(candidates_df, samples_df)),
            get_rules_by_layout([layout]),
        )
        decisions_df = linker.decide(samples_df)
        for report, report_df in (
            (outputs.UNMATCHED_OUTPUT, filter_unmatched(decisions_df)),
            (outputs.AMBIGUOUS_OUTPUT, get_ambiguous_candidates(linker, decisions_df)),
        ):
            partition_path = f"{base_dir}/streamed_{report.name}/batch={batch_id}"
            write_csv(
                report_df.selectExpr(*report.schema.names),
                partition_path,
                report.null_text,
            )
        overwrite_table(
            decisions_df.select("sample_id", *DECISION_COLUMNS),
            f"{decisions_path}/batch={batch_id}",
        )

    run_foreach_batch(
        _stream_samples(spark, source, layout, files_per_batch),
        decisions_path,
        link_batch,
    )
    return spark.read.parquet(decisions_path).drop("batch")


def stream_sample_capture_pairs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    layout: SheetLayout = LAYOUT_2010,
) -> DataFrame:
    """Incrementally join the sample and capture streams on the strictest join key.

    Either side can arrive arbitrarily late, so every row is retained. Rows are buffered in a
    Parquet table rather than in stream-stream join state, which would permanently assign all rows
    of a key to one task. Each micro-batch appends the pairs in which at least one side is new, and
    reads only the buffer partitions for its own dates.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    pairs_path = f"{base_dir}/sample_capture_pairs"
    buffer_path = f"{base_dir}/waiting_rows"
    join_keys = [*layout.rules.block, *layout.rules.tiers[0]]
    captures_df = get_linkable_captures(
        stream_table(spark, source, "captures", files_per_batch)
    )
    samples_df = _stream_samples(spark, source, layout, files_per_batch)
    streams = [
        samples_df.select(*join_keys, "sample_id", "vial_id"),
        captures_df.filter(layout.rules.capture_filter).select(
            *join_keys, "capture_id", "subject_id"
        ),
    ]

    def join_pairs(samples_df: DataFrame, captures_df: DataFrame) -> DataFrame:
        samples_df = samples_df.filter("sample_id IS NOT NULL").select(
            *join_keys, "sample_id", "vial_id"
        )
        captures_df = captures_df.filter("sample_id IS NULL").select(
            *join_keys, "capture_id", "subject_id"
        )
        return skew_join(samples_df, captures_df, join_keys, ["sample_id"]).selectExpr(
            "sample_id",
            "capture_id",
            "subject_id",
            "sample_date AS capture_date",
            "vial_id",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df)
        writer = (
            new_df.withColumn("batch", lit(batch_id))
            .hint("rebalance", "sample_date")
            .write
        )
        writer.partitionBy("sample_date", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(buffer_path, mode="overwrite")
        pair_dfs = [join_pairs(new_df, new_df)]
        if batch_id > 0 and (sample_dates := _collect_distinct_dates(new_df, layout)):
            partition_paths = [
                f"{buffer_path}/sample_date={sample_date}"
                for sample_date in sample_dates
            ]
            buffered_df = spark.read.option("basePath", buffer_path).parquet(
                *partition_paths
            )
            buffered_df = checkpoint(
                prefilter(buffered_df.filter(f"batch < {batch_id}"), new_df, join_keys)
            )
            pair_dfs += [
                join_pairs(new_df, buffered_df),
                join_pairs(buffered_df, new_df),
            ]
        overwrite_table(stack(pair_dfs), f"{pairs_path}/batch={batch_id}")

    run_foreach_batch(
        stack(streams).filter(in_years("sample_date", layout.rules.years)),
        pairs_path,
        process_batch,
    )
    return spark.read.parquet(pairs_path).drop("batch")
