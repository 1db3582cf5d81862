"""Extract vial labels and times from comment formats that the grammars do not cover.

Every number in a comment is a candidate span. The grammars provide weak supervision, so no manual
annotation is needed: they identify label and time spans, and fully parsed comments also supply
negative examples. A naive Bayes classifier is trained on each span's shape and context. Because it
treats features independently, it still recognizes a familiar label or time next to unseen words.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    upper,
    when,
)

from samplelink.functions.clock import parse_time_strict
from samplelink.functions.text import full_match_or_null
from samplelink.learning.holdout import is_holdout, write_report
from samplelink.operators.extraction import CommentPeriod, parse_notes_by_season
from samplelink.sources.tables import Source, read_table
from samplelink.study import DEFAULT_STUDY
from samplelink.workspace import checkpoint, resolve_output_dir

SPAN_KINDS = ("other", "label", "time")
UNCERTAIN_KIND = "doubtful"

# Matches a malformed time, or a number with an optional single-letter prefix, minutes and am/pm.
SPAN_PATTERN = (
    r"[0-9]{1,3}:[0-9]{3,}"
    r"|(?:(?<![a-z0-9])[a-z] ?)?[0-9]+(?:[:h.][0-9]{2}(?![0-9]))?(?: ?[ap]m(?![a-z]))?"
)

# A label and a time are sometimes concatenated without a separator. These define the digit counts
# such a label can have and the fieldwork times that can follow it.
CONCATENATED_LABEL_DIGITS = (4, 5)
FIELD_TIME_PATTERN = (
    r"(?:(?:0?[5-9]|1[0-9]|2[01])[:h]?[0-5][0-9](?![0-9]|[:h][0-9]| ?[ap]m\b)"
    r"|(?:0?[5-9]|1[01])(?:[:h]?[0-5][0-9])? ?am\b|(?:0?[1-9]|12)(?:[:h]?[0-5][0-9])? ?pm\b)"
)
UNSPLIT_LABEL_TIME_PATTERN = "[0-9]{6}|[0-9]{5}[ap]m|[0-9]{3}[:h][0-9]|:[0-9]{3}"

# Substitutions that produce a span's shape feature. Shapes are coarse because the grammars never
# match some formats: ``9am`` must share a shape with ``9:30am``, and 3-digit with 5-digit labels.
TOKEN_SHAPES = {"^[a-z]": "a", "^[0-9:h.]+[ap]m": "m", "[0-9]{3,5}": "N", "[0-9]+": "n"}

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_HASH_FEATURES = 2**14


def _split_label_and_time(text: Column) -> Column:
    """Insert a space between a concatenated label and time if the split point is unambiguous."""
    for num_digits in CONCATENATED_LABEL_DIGITS:
        other_lengths = "|".join(
            f"[0-9]{{{n}}}" for n in CONCATENATED_LABEL_DIGITS if n != num_digits
        )
        label_pattern = f"(?<=[a-z] ?)(?!(?:{other_lengths}){FIELD_TIME_PATTERN})([0-9]{{{num_digits}}})(?={FIELD_TIME_PATTERN})"
        text = regexp_replace(text, label_pattern, "$1 ")
    return text


def find_spans(captures_df: DataFrame, periods: Sequence[CommentPeriod]) -> DataFrame:
    """Return one row per span with its features (``clues``) and weak label (``grammar_kind``).

    ``as_label`` and ``as_time`` hold the parsed value, or null if the span is not valid as that
    kind. ``is_example`` flags labeled examples: spans the grammar extracted, plus the remaining
    spans of comments where it found both a label and a time, unless they resemble another label or
    time.
    """
    comments = col("comments")
    parsed_df = captures_df.filter(comments.rlike("[0-9]")).select(
        "capture_id",
        is_holdout("capture_id"),
        parse_notes_by_season(periods).alias("read"),
        _split_label_and_time(lower(comments)).alias("text"),
    )
    tokenized_df = parsed_df.withColumns(
        {
            "spans": regexp_extract_all("text", lit(SPAN_PATTERN), 0),
            "gaps": split("text", SPAN_PATTERN),
        }
    )
    spans_df = tokenized_df.selectExpr(
        "*", "posexplode(spans) AS (position, span)"
    ).selectExpr(
        "capture_id",
        "is_holdout",
        "IF(read.has_note, read, NULL) AS read",
        "position + 1 AS span_number",
        "span",
        "replace(span, ' ', '') AS compact",
        "gaps[position] AS before",
        "gaps[position + 1] AS after",
    )
    derived_columns = {
        "as_label": upper(full_match_or_null("compact", "[a-z]?[0-9]{3,5}")),
        "as_time": parse_time_strict("compact"),
        "is_glued": col("compact").rlike(UNSPLIT_LABEL_TIME_PATTERN),
    }
    shape = col("compact")
    for pattern, symbol in TOKEN_SHAPES.items():
        shape = regexp_replace(shape, pattern, symbol)
    features = {
        "shape": shape,
        "start": expr("compact RLIKE '^[a-z]'"),
        "clock": col("compact").rlike(f"^{FIELD_TIME_PATTERN}|[0-9][:h.]"),
        "word_before": regexp_extract("before", r"(?<![a-z])([a-z]++)[^a-z]*+\z", 1),
        "word_after": regexp_extract("after", r"\A ?([a-z]+|.?)", 1),
    }
    grammar_kind = """
        CASE WHEN as_label IN (read.first, read.second) THEN 'label'
             WHEN compact = read.time THEN 'time'
             ELSE 'other' END
    """
    is_negative_example = """
        read.first IS NOT NULL AND read.time IS NOT NULL AND NOT compact RLIKE '^[a-z][0-9]{3}'
        AND (as_time IS NULL OR compact RLIKE '^[0-9]{3}$' AND after RLIKE '^ ?[a-z]')
    """
    is_example = f"NOT is_glued AND (grammar_kind != 'other' OR {is_negative_example})"
    return (
        spans_df.withColumns(derived_columns)
        .withColumn("grammar_kind", expr(grammar_kind))
        .select(
            "capture_id",
            "span_number",
            "span",
            *derived_columns,
            "is_holdout",
            "grammar_kind",
            expr(is_example).alias("is_example"),
            array(
                [concat_ws("=", lit(name), features[name]) for name in features]
            ).alias("clues"),
        )
    )


def _hash_features(spans_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="clues", outputCol="features"
    )
    return hashing_tf.transform(spans_df)


def fit_model(train_df: DataFrame) -> NaiveBayesModel:
    """Train a naive Bayes classifier to predict ``grammar_kind`` from ``clues``.

    One synthetic example per class ensures that every class is represented. The one for vial labels
    sets ``clock=true``, because a label can look like a time even if none in the training seasons
    does.
    """
    synthetic_features = (
        f"IF(id = {SPAN_KINDS.index('label')}, array('clock=true'), array())"
    )
    class_ids_df = train_df.sparkSession.range(len(SPAN_KINDS), numPartitions=1)
    weighted_df = (
        train_df.groupBy(
            array_position(lit(list(SPAN_KINDS)), col("grammar_kind")) - 1, "clues"
        )
        .count()
        .toDF("label", "clues", "weight")
        .union(class_ids_df.selectExpr("id", synthetic_features, "1"))
    )
    return NaiveBayes(weightCol="weight", smoothing=1e-5).fit(
        _hash_features(weighted_df)
    )


def classify_spans(spans_df: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add each span's predicted ``kind`` and the model's ``confidence``.

    Spans that cannot be parsed as the predicted kind, such as ``29:99`` or a label concatenated
    with a time, are marked ``doubtful`` instead.
    """
    predicted_kind = get(lit(list(SPAN_KINDS)), col("prediction").cast("int"))
    is_uncertain = (
        col("is_glued")
        | ((predicted_kind == "label") & isnull("as_label"))
        | ((predicted_kind == "time") & isnull("as_time"))
    )
    return model.transform(_hash_features(spans_df)).select(
        *spans_df.columns,
        when(is_uncertain, UNCERTAIN_KIND).otherwise(predicted_kind).alias("kind"),
        when(~is_uncertain, array_max(vector_to_array("probability"))).alias(
            "confidence"
        ),
    )


def compute_holdout_confusion_matrix(predictions_df: DataFrame) -> dict:
    """Return the holdout confusion matrix as ``{grammar_kind: {predicted_kind: count}}``."""
    counts_df = (
        predictions_df.filter("is_holdout AND is_example")
        .groupBy("grammar_kind", "kind")
        .count()
    )
    matrix = {
        kind: dict.fromkeys([*SPAN_KINDS, UNCERTAIN_KIND], 0) for kind in SPAN_KINDS
    }
    for grammar_kind, predicted_kind, count in counts_df.collect():
        matrix[grammar_kind][predicted_kind] = count
    return matrix


def learned_comment_extraction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    periods: Sequence[CommentPeriod] = DEFAULT_STUDY.comment_periods,
) -> DataFrame:
    """Extract vial labels and times from the comments of all seasons using a trained classifier.

    ``is_new`` flags spans missed by the per-season extraction as candidates for manual review.
    Spans of kind ``doubtful`` have no parsed value and must be reviewed manually.
    The model is saved as ``comment_model``, along with a holdout evaluation report. If
    ``model_path`` is set, that model is loaded instead.
    """
    output_path = resolve_output_dir(spark, output_dir)
    spans_df = checkpoint(find_spans(read_table(spark, source, "captures"), periods))
    if model_path:
        model = NaiveBayesModel.load(model_path)
    else:
        model = fit_model(spans_df.filter("is_example AND NOT is_holdout"))
        model.write().overwrite().save(f"{output_path}/comment_model")
    predictions_df = classify_spans(spans_df, model)
    write_report(
        spark,
        f"{output_path}/comment_model_report.json",
        compute_holdout_confusion_matrix(predictions_df),
    )
    return predictions_df.filter("kind != 'other'").selectExpr(
        "capture_id",
        "span_number",
        "span",
        "kind",
        "IF(kind = 'label', upper(replace(span, ' ', '')), NULL) AS vial_id",
        "IF(kind = 'time', as_time, NULL) AS sample_time",
        "confidence",
        "kind != grammar_kind AS is_new",
        "is_holdout",
    )
