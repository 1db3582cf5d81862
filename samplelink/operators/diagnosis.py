"""Diagnose why a sample did not match any capture."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, isnotnull, lit, when

from samplelink.functions.dates import in_years
from samplelink.operators.keys import null_safe_join, masked_key, prefilter
from samplelink.operators.linkage import CAPTURE_TO_SAMPLE_COLUMNS, LinkRules

# Maps each reason, most likely first, to the columns a capture must share with the sample.
DIAGNOSTIC_KEYS = {
    "other_details": ("ear", "tag", "grid", "sample_date"),
    "swapped_tags": ("tag", "other_tag", "grid", "sample_date"),
    "other_grid": ("ear", "tag", "sample_date"),
    "other_date": ("ear", "tag", "grid"),
}


def diagnose_unmatched(
    unmatched: DataFrame, captures: DataFrame, rules: Mapping[str, LinkRules]
) -> DataFrame:
    """Add a ``reason`` column. Captures are filtered and aggregated by key to avoid join fan-out."""
    sample_keys = _explode_diagnostic_keys(_explode_ears(unmatched))
    candidates = prefilter(
        _explode_diagnostic_keys(
            _explode_ears(captures.withColumnsRenamed(CAPTURE_TO_SAMPLE_COLUMNS))
        ),
        sample_keys,
        ["clue"],
    )
    capture_keys = candidates.groupBy("clue").agg(
        expr("bool_or(subject_id IS NULL) AS unnamed")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast too much.
    best_matches = (
        null_safe_join(sample_keys, capture_keys.hint("merge"), ["clue"], "inner")
        .groupBy("layout", "sample_id")
        .agg(
            expr("min(clue_number) AS clue_number"),
            expr("bool_or(unnamed AND clue_number = 0) AS no_subject"),
        )
    )
    in_period = lit(False)
    for layout, rule in rules.items():
        in_period |= (col("layout") == layout) & in_years("sample_date", rule.years)
    reason = (
        when(~in_period.eqNullSafe(True), "outside_period")
        .when(expr("tag_left IS NULL AND tag_right IS NULL"), "no_tags")
        .when(col("no_subject"), "no_subject")
        .when(isnotnull("clue_number"), get(lit(list(DIAGNOSTIC_KEYS)), "clue_number"))
        .otherwise("unknown_tags")
    )
    diagnosed = unmatched.join(best_matches, ["layout", "sample_id"], "left")
    return diagnosed.withColumn("reason", reason).drop("clue_number", "no_subject")


def _explode_ears(df: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 'left', tag_left, tag_right, 'right', tag_right, tag_left)"
    return df.selectExpr("*", f"{stack_expr} AS (ear, tag, other_tag)").filter(
        "tag IS NOT NULL"
    )


def _explode_diagnostic_keys(ears: DataFrame) -> DataFrame:
    """Explode each ear into one row per diagnostic key whose columns are all non-null."""
    not_null_checks = [
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
        for columns in DIAGNOSTIC_KEYS.values()
    ]
    return (
        ears.selectExpr(
            "*",
            f"posexplode(array({', '.join(not_null_checks)})) AS (clue_number, is_filled)",
        )
        .filter("is_filled")
        .withColumn("clue", masked_key("clue_number", list(DIAGNOSTIC_KEYS.values())))
    )
