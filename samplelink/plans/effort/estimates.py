"""Approximate aggregates from fixed-size sketches, for groups too large to sort or count exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    year,
)

from samplelink.operators.stacking import stack
from samplelink.sources.tables import Source, read_table
from samplelink.workspace import resolve_output_dir, overwrite_table

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _group_by_season(captures: DataFrame):
    valid_captures = captures.filter("grid IS NOT NULL AND capture_date IS NOT NULL")
    return valid_captures.groupBy("grid", year("capture_date").alias("year"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the stored grid-year sketches into estimates for all four grains."""
    aggregates = [
        expr("coalesce(sum(capture_count), 0) AS capture_count"),
        expr("hll_sketch_estimate(hll_union_agg(subjects)) AS subject_estimate"),
    ]
    grain = expr("elt(int(grouping_id()) + 1, 'grid_year', 'grid', 'year') AS grain")
    grouped = sketches.groupingSets(
        [["grid", "year"], ["grid"], ["year"]], "grid", "year"
    )
    estimates = stack(
        [
            grouped.agg(grain, *aggregates),
            sketches.agg(lit("total").alias("grain"), *aggregates),
        ]
    )
    return estimates.select(
        "grain", "grid", "year", "capture_count", "subject_estimate"
    )


def approx_subject_counts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct animal counts per grid and year, per grid, per year and overall.

    One HyperLogLog sketch is stored per grid and year. Sketches merge without double counting, so
    the coarser grains are rolled up from them instead of rescanning the captures.
    """
    identified_captures = read_table(spark, source, "captures").filter(
        "subject_id IS NOT NULL"
    )
    sketches = _group_by_season(identified_captures).agg(
        count("*").alias("capture_count"),
        hll_sketch_agg("subject_id", SKETCH_BITS).alias("subjects"),
    )
    return roll_up_sketches(
        overwrite_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/subject_sketches"
        )
    )


def approx_weight_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate body weight quantiles per grid and year, to help detect mistyped weights.

    Zero and negative weights are sentinel values for "not weighed" and are excluded.
    """
    weighed_captures = read_table(spark, source, "captures").filter(
        "wgt > 0 AND wgt < double('inf')"
    )
    season_stats = _group_by_season(weighed_captures).agg(
        count("*").alias("weight_count"),
        percentile_approx("wgt", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return season_stats.selectExpr("grid", "year", "weight_count", *quantile_exprs)
