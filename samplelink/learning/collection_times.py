"""Impute collection times with an additive model of month, grid and observer effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month

from samplelink.functions.clock import minute_of_day
from samplelink.learning.holdout import is_holdout, write_report
from samplelink.operators.keys import null_safe_join
from samplelink.operators.stacking import stack
from samplelink.sources.tables import Source, read_table
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table

# Ordered from coarsest to finest, so an unseen observer still gets the grid effect.
FACTORS = ("month", "grid", "obs")
NOON_MINUTE = 720.0
LAST_MINUTE = 1439.0

# Pseudo-count of zero-residual captures, which shrinks each effect toward zero.
SHRINKAGE = 2


def fit_effects(train_df: DataFrame) -> DataFrame:
    """Fit ``observed_minute`` as an overall mean plus one ``effect`` per ``factor`` and ``level``.

    Each factor is fitted on the residuals of the previous ones. The number of observers and grids
    grows with the study, so the model is stored as a table and applied with joins.
    """
    residuals_df = checkpoint(
        train_df.groupBy(*FACTORS).agg(
            expr("count(*) AS n"), expr("avg(observed_minute) AS rest")
        )
    )
    intercept_df = residuals_df.selectExpr(
        "'overall' AS factor",
        "CAST(NULL AS string) AS level",
        f"coalesce(sum(n * rest) / sum(n), {NOON_MINUTE}D) AS effect",
    )
    residuals_df = residuals_df.withColumn(
        "rest", col("rest") - intercept_df.first().effect
    )
    model_dfs = [intercept_df]
    for factor in FACTORS:
        effects_df = (
            residuals_df.dropna(subset=factor)
            .groupBy(factor)
            .agg(expr(f"sum(n * rest) / (sum(n) + {SHRINKAGE}) AS effect"))
        )
        model_dfs.append(
            effects_df.selectExpr(
                f"'{factor}' AS factor", f"{factor} AS level", "effect"
            )
        )
        residuals_df = null_safe_join(residuals_df, effects_df, [factor]).selectExpr(
            *FACTORS, "n", "rest - coalesce(effect, 0) AS rest"
        )
    return stack(model_dfs)


def predict_minutes(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a ``predicted_minute`` column. Null or unseen factor levels contribute no effect."""
    predictions_df = df.withColumn(
        "minute", lit(model_df.filter("factor = 'overall'").first().effect)
    )
    for factor in FACTORS:
        effects_df = model_df.filter(f"factor = '{factor}'").selectExpr(
            f"level AS {factor}", "effect"
        )
        predictions_df = null_safe_join(
            predictions_df, effects_df, [factor]
        ).selectExpr(*df.columns, "minute + coalesce(effect, 0) AS minute")
    clamped_minute = f"least(greatest(minute, 0), {LAST_MINUTE}D) AS predicted_minute"
    return predictions_df.selectExpr(*df.columns, clamped_minute)


def evaluate_holdout_error(predictions_df: DataFrame, train_df: DataFrame) -> dict:
    """Return the holdout mean absolute error of the model and of a training-median baseline."""
    median = train_df.selectExpr(
        f"coalesce(median(observed_minute), {NOON_MINUTE}D)"
    ).first()[0]
    return (
        predictions_df.filter("is_holdout")
        .selectExpr(
            "count(observed_minute) AS observed",
            "avg(abs(observed_minute - predicted_minute)) AS mean_error",
            f"avg(abs(observed_minute - {median}D)) AS mean_error_of_median",
        )
        .first()
        .asDict()
    )


def learned_time_imputation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the collection time, as minute of day, for each capture with a vial record.

    The model is trained on valid times outside the holdout set and saved as ``time_model``, along
    with a holdout evaluation report. If ``model_path`` is set, that model is loaded instead.
    """
    output_path = resolve_output_dir(spark, output_dir)
    times_df = (
        read_table(spark, source, "vial_records")
        .groupBy("capture_id")
        .agg(F.min(minute_of_day(col("sample_time"))).alias("observed_minute"))
    )
    captures_df = checkpoint(
        read_table(spark, source, "captures")
        .join(times_df, "capture_id")
        .withColumn("month", month("capture_date").cast("string"))
        .select("capture_id", "observed_minute", is_holdout("capture_id"), *FACTORS)
    )
    train_df = captures_df.filter("NOT is_holdout AND observed_minute IS NOT NULL")
    if model_path:
        model_df = spark.read.parquet(model_path)
    else:
        model_df = overwrite_table(fit_effects(train_df), f"{output_path}/time_model")
    predictions_df = predict_minutes(captures_df, model_df).drop(*FACTORS)
    write_report(
        spark,
        f"{output_path}/time_model_report.json",
        evaluate_holdout_error(predictions_df, train_df),
    )
    return predictions_df
