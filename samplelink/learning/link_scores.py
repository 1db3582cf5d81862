"""Candidate capture scoring with a logistic regression model trained on manual verdicts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from samplelink.functions.text import sql_text
from samplelink.learning.holdout import is_holdout, write_report
from samplelink.operators.keys import null_safe_join, skew_join, prefilter
from samplelink.operators.linkage import get_linkable_captures
from samplelink.plans.links.verdicts import PAIR_KEY, read_verdicts
from samplelink.plans.sheets.standardizing import samples_standardized
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import DETAILED_LAYOUTS, NOT_EXCLUDED
from samplelink.workspace import checkpoint, resolve_output_dir

MAX_DAYS_APART = 3

# Boolean features of a sample and a ``capture``; null is treated as false.
FEATURES = (
    "sample_date = capture.sample_date",
    "abs(datediff(sample_date, capture.sample_date)) = 1",
    "tag_left = capture.tag_left AND tag_right = capture.tag_right",
    "tag_left != capture.tag_left OR tag_right != capture.tag_right",
    "obs = capture.obs",
    "obs != capture.obs",
    "locx = capture.locx",
    "locx != capture.locx",
    "try_cast(locy AS double) = try_cast(capture.locy AS double)",
    "try_cast(locy AS double) != try_cast(capture.locy AS double)",
    "weight = capture.weight",
    "weight != capture.weight",
    "abs(weight - capture.weight) > 5",
    "comments = capture.comments",
    "comments != capture.comments",
    f"capture.comments RLIKE {sql_text(NOT_EXCLUDED.comments_without)}",
)


def find_candidate_pairs(samples: DataFrame, captures: DataFrame) -> DataFrame:
    """Return sample-capture pairs that share a grid and a tag and are within ``MAX_DAYS_APART``.

    Captures are bucketed by week and each sample is exploded to the one or two weeks its date range
    overlaps, which turns the range join into an equi-join. ``facts`` holds each pair's features.
    """
    join_keys = ["grid", "ear", "tag", "week"]
    unpivot_tags_sql = "stack(2, 'left', tag_left, 'right', tag_right) AS (ear, tag)"

    def week_sql(offset_days: int) -> str:
        return f"floor((unix_date(sample_date) + {offset_days}) / {2 * MAX_DAYS_APART + 1})"

    weeks_sql = f"explode(sequence({week_sql(-MAX_DAYS_APART)}, {week_sql(MAX_DAYS_APART)})) AS week"
    keyed_samples = (
        samples.selectExpr("*", unpivot_tags_sql)
        .selectExpr("*", weeks_sql)
        .dropna(subset=join_keys)
    )
    keyed_captures = (
        get_linkable_captures(captures)
        .selectExpr(
            "grid",
            unpivot_tags_sql,
            f"{week_sql(0)} AS week",
            "capture_id",
            "struct(*) AS capture",
        )
        .dropna(subset=join_keys)
    )
    features_sql = ", ".join(f"({feature}) IS TRUE" for feature in FEATURES)
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it would
    # broadcast far too much data.
    return (
        skew_join(
            keyed_samples,
            prefilter(keyed_captures, keyed_samples, join_keys).hint("merge"),
            join_keys,
            ["sample_id"],
        )
        .filter(f"abs(datediff(sample_date, capture.sample_date)) <= {MAX_DAYS_APART}")
        .filter("ear = 'left' OR (tag_left = capture.tag_left) IS NOT TRUE")
        .selectExpr(*PAIR_KEY, f"array({features_sql}) AS facts")
    )


def fit_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``verdict`` on ``facts``; return None unless both classes occur.

    Identical examples are aggregated into one weighted row, so training iterates over a small
    table.
    """
    weighted_df = checkpoint(
        examples.groupBy("facts", "verdict").agg(count("*").alias("weight"))
    )
    if weighted_df.select("verdict").distinct().count() < 2:
        return None
    training_df = weighted_df.select(
        array_to_vector(col("facts").cast("array<double>")).alias("features"),
        col("verdict").cast("double").alias("label"),
        "weight",
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        training_df
    )


def score(model: LogisticRegressionModel | None) -> Column:
    """Return a pair's match probability given its ``facts``, or 0.5 if there is no model."""
    if model is None:
        return lit(0.5)
    terms = [
        f"IF(facts[{i}], {float(weight)}D, 0)"
        for i, weight in enumerate(model.coefficients)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def evaluate_holdout_auc(scored_df: DataFrame) -> dict:
    """Return the match count, non-match count and ROC AUC of the holdout set.

    Each feature combination has at most one score, so the per-score counts are safe to collect.
    """
    holdout_df = scored_df.filter("is_holdout AND verdict IS NOT NULL")
    score_counts = holdout_df.groupBy("score").agg(
        count_if("verdict"), count_if(~holdout_df.verdict)
    )
    matches = non_matches = concordant_pairs = 0
    for _, positives, negatives in sorted(score_counts.collect()):
        concordant_pairs += positives * (non_matches + negatives / 2)
        matches = matches + positives
        non_matches = non_matches + negatives
    auc = (
        concordant_pairs / (matches * non_matches) if matches and non_matches else None
    )
    return {"matches": matches, "others": non_matches, "area_under_roc": auc}


def learned_link_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score each detailed sample's candidate captures, as a better fallback than the lowest id.

    The model is trained on the verdicts outside the holdout set and saved as ``link_model``,
    alongside a holdout evaluation report. If ``model_path`` is set, that model is loaded instead.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    samples = samples_standardized(spark, source, layouts=DETAILED_LAYOUTS)
    pairs = checkpoint(
        find_candidate_pairs(samples, read_table(spark, pinned(source), "captures"))
        .join(read_verdicts(spark, source), PAIR_KEY, "left")
        .select("*", is_holdout("sample_id"))
    )
    if model_path:
        model = LogisticRegressionModel.load(model_path)
    elif model := fit_model(pairs.filter("NOT is_holdout AND verdict IS NOT NULL")):
        model.write().overwrite().save(f"{resolved_dir}/link_model")
    scored_df = pairs.withColumn("score", score(model)).drop("facts")
    write_report(
        spark, f"{resolved_dir}/link_model_report.json", evaluate_holdout_auc(scored_df)
    )
    best_matches = scored_df.groupBy("layout", "sample_id").agg(
        expr("min_by(capture_id, struct(-score, capture_id)) AS best_id")
    )
    return null_safe_join(scored_df, best_matches, ["layout", "sample_id"]).selectExpr(
        *scored_df.columns, "capture_id = best_id AS is_best"
    )
