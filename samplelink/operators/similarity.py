"""Fuzzy matching by date, tags and comments, for samples that have no exact key match.

Each operator first deduplicates samples and captures, then joins on values that any fuzzy match
must share. This avoids all-pairs comparisons within large groups without missing any matches.
All operators expect captures as returned by ``linkage.get_linkable_captures``, and read the samples
more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, date_add, expr, lit, sha2, xxhash64

from samplelink.functions.text import serial_label, word_set
from samplelink.operators.keys import (
    first_per_key,
    null_safe_join,
    skew_join,
    prefilter,
)
from samplelink.operators.linkage import count_and_min_aggs
from samplelink.operators.stacking import stack
from samplelink.workspace import checkpoint

SAMPLE_KEY = ("layout", "sample_id")

# Up to this many direct comparisons per capture are cheaper than generating its tag variants.
MAX_DIRECT_COMPARISONS = 100

# The variant count grows polynomially with length, so longer tag pairs are joined on segments.
MAX_VARIANT_LENGTH = 24

# Comments of up to this many words are joined on word pairs, which are far more selective.
MAX_PAIRED_WORDS = 24


def match_nearest_date(
    samples: DataFrame, captures: DataFrame, max_days: int
) -> DataFrame:
    """Match each sample to the best capture with its grid and tags, 1 to ``max_days`` days away.

    Candidates are ranked by nearest date, then earlier date, then lowest id. ``fit_count`` is the
    total number of candidates.
    """
    join_keys = ["grid", "tag_left", "tag_right", "sample_date"]
    shifted_samples = (
        samples.dropna(subset=join_keys)
        .withColumn(
            "day_offset", expr(f"explode(sequence(-{max_days}, {max_days}, 1))")
        )
        .filter("day_offset != 0")
        .withColumn("sample_date", date_add("sample_date", "day_offset"))
    )
    daily_captures = (
        prefilter(captures, shifted_samples, join_keys)
        .groupBy(*join_keys)
        .agg(*count_and_min_aggs("fits"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast the samples.
    return (
        null_safe_join(
            shifted_samples, daily_captures.hint("merge"), join_keys, "inner"
        )
        .groupBy(*SAMPLE_KEY)
        .agg(
            expr(
                "min(struct(abs(day_offset), day_offset, capture_id, subject_id)) AS best"
            ),
            expr("sum(fits) AS fit_count"),
        )
        .select(
            *SAMPLE_KEY,
            "best.capture_id",
            "best.subject_id",
            "best.day_offset",
            "fit_count",
        )
    )


def match_similar_tags(
    samples: DataFrame,
    captures: DataFrame,
    max_distance: int,
    max_direct: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Match each sample to the best capture on its grid and day within ``max_distance`` tag edits.

    The edit distance is summed over both ear tags, as written and with the ears swapped. Candidates
    are ranked by fewest edits, then unswapped first, then lowest id. ``fit_count`` is the number of
    captures within the distance limit.

    Days with more than ``max_direct`` distinct sample tag pairs are joined on deletion variants
    instead of compared directly: two strings within k edits become equal after deleting at most k
    characters from each. Long strings are split into k + 1 segments, since k edits must leave at
    least one segment unchanged.
    """
    day_key = ["grid", "sample_date"]
    tag_key = [*day_key, "tag_left", "tag_right"]
    normalized_tags = {name: serial_label(name) for name in ("tag_left", "tag_right")}
    samples = (
        samples.withColumns(normalized_tags).select(*SAMPLE_KEY, *tag_key).dropna()
    )
    sample_tags = samples.select(*tag_key).distinct()
    sample_days = sample_tags.groupBy(*day_key).agg(
        expr(f"count(*) > {max_direct} AS crowded")
    )

    both_orders = "array(tag_left || ' ' || tag_right, tag_right || ' ' || tag_left)"
    sample_tags = null_safe_join(sample_tags, sample_days, day_key).selectExpr(
        *tag_key, f"explode(IF(crowded, {both_orders}, array(''))) AS variant"
    )
    capture_tags = (
        null_safe_join(
            prefilter(captures, samples, day_key), sample_days, day_key, "inner"
        )
        .withColumns(normalized_tags)
        .groupBy(
            *day_key,
            "crowded",
            expr("tag_left AS worn_left"),
            expr("tag_right AS worn_right"),
        )
        .agg(*count_and_min_aggs("fits"))
        .withColumn("variant", expr("IF(crowded, worn_left || ' ' || worn_right, '')"))
    )
    sample_tags = checkpoint(sample_tags)
    capture_tags = checkpoint(capture_tags)

    def explode_variants(df: DataFrame, tolerance: int) -> DataFrame:
        short_tags = df.filter(f"length(variant) <= {MAX_VARIANT_LENGTH + tolerance}")
        return _explode_deletion_variants(short_tags, max_distance).union(
            _explode_segments(df, max_distance, tolerance)
        )

    def edit_distance(left: str, right: str) -> str:
        """Return SQL for the Levenshtein distance, capped to keep the cost linear in tag length."""
        distance_expr = f"levenshtein({left}, {right}, {max_distance})"
        return f"coalesce(nullif({distance_expr}, -1), {max_distance + 1})"

    sample_variants = explode_variants(sample_tags, tolerance=max_distance)
    capture_variants = explode_variants(capture_tags, tolerance=0)
    similar_pairs = (
        skew_join(sample_variants, capture_variants, [*day_key, "variant"], tag_key)
        .selectExpr(
            *tag_key,
            "capture_id",
            "subject_id",
            "fits",
            f"{edit_distance('tag_left', 'worn_left')} + {edit_distance('tag_right', 'worn_right')} AS straight",
            f"{edit_distance('tag_left', 'worn_right')} + {edit_distance('tag_right', 'worn_left')} AS crossed",
        )
        .selectExpr(
            "*",
            "least(straight, crossed) AS tag_distance",
            "crossed < straight AS is_swapped",
        )
        .filter(f"tag_distance <= {max_distance}")
        .distinct()
    )
    best_matches = similar_pairs.groupBy(*tag_key).agg(
        expr("min(struct(tag_distance, is_swapped, capture_id, subject_id)) AS best"),
        expr("sum(fits) AS fit_count"),
    )
    match_columns = [
        f"best.{name}"
        for name in ("capture_id", "subject_id", "tag_distance", "is_swapped")
    ]
    return null_safe_join(samples, best_matches, tag_key, "inner").select(
        *SAMPLE_KEY, *match_columns, "fit_count"
    )


def _explode_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Explode ``variant`` into hashes of the strings left by up to ``max_deletions`` deletions.

    Characters are deleted from left to right, and a position past the end deletes nothing. Within a
    run of equal characters only the first is tried, since the others would yield the same string.
    """
    df = df.withColumn("_from", lit(1))
    deletion_exprs = {
        "variant": expr("substr(variant, 1, _at - 1) || substr(variant, _at + 1)"),
        "_from": col("_at"),
    }
    for _ in range(max_deletions):
        df = (
            df.selectExpr("*", "explode(sequence(_from, length(variant) + 1)) AS _at")
            .filter(
                "_at = _from OR substr(variant, _at, 1) != substr(variant, _at - 1, 1)"
            )
            .withColumns(deletion_exprs)
            .drop("_at")
        )
    return df.withColumn("variant", xxhash64("variant")).drop("_from")


def _explode_segments(df: DataFrame, max_edits: int, tolerance: int) -> DataFrame:
    """Explode each long ``variant`` into the hashes of its ``max_edits + 1`` segments.

    With a nonzero ``tolerance``, emit every substring that could be a segment of a string whose
    length differs by up to ``tolerance`` characters, shifted by up to as many positions.
    """
    offsets = f"explode(sequence(-{tolerance}, {tolerance}))"
    start, end = (
        f"_length * {part} div {max_edits + 1}" for part in ("_part", "(_part + 1)")
    )
    return (
        df.filter(f"length(variant) > {MAX_VARIANT_LENGTH - tolerance}")
        .selectExpr("*", f"{offsets} AS _growth")
        .selectExpr("*", "length(variant) + _growth AS _length", f"{offsets} AS _shift")
        .filter(f"_length > {MAX_VARIANT_LENGTH}")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS _part")
        .withColumn(
            "_segment", expr(f"substr(variant, {start} + _shift + 1, {end} - {start})")
        )
        .withColumn("variant", xxhash64("_length", "_part", "_segment"))
        .select(*df.columns)
    )


def match_similar_comments(
    samples: DataFrame,
    captures: DataFrame,
    block_columns: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Match each sample to the capture in its block with the most similar comment.

    ``similarity`` is the Jaccard index of the two word sets; ties go to the lowest id.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    comment_key = [*block_columns, "wording"]
    capture_comments = (
        _tokenize_comments(prefilter(captures, samples, block_columns))
        .groupBy(*comment_key, "words")
        .agg(*count_and_min_aggs("copies"))
    )
    samples = _tokenize_comments(samples).select(*SAMPLE_KEY, *comment_key, "words")
    sample_comments = samples.select(*comment_key, "words").distinct()
    similar_pairs = jaccard_join(
        sample_comments, capture_comments, block_columns, min_similarity
    )
    best_matches = first_per_key(
        similar_pairs, comment_key, ["-similarity", "capture_id"]
    )
    return null_safe_join(samples, best_matches, comment_key, "inner").drop(
        *comment_key, "words"
    )


def _tokenize_comments(df: DataFrame) -> DataFrame:
    """Add the comment's ``words`` and their hash ``wording``, which serves as a join key."""
    tokenized = df.withColumn("words", word_set("comments"))
    return tokenized.withColumn("wording", sha2(array_join("words", " "), 256))


def jaccard_join(
    sample_comments: DataFrame,
    capture_comments: DataFrame,
    block_columns: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Join each sample ``wording`` to the captures with at least ``min_similarity``.

    The result may contain duplicate pairs. The join uses prefix filtering: with words sorted rarest
    first, two similar sets have their first common word within a short prefix, and their second
    within a prefix one word longer (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    Those words are the join keys, salted if skewed. Each pair is scored in the task that generates
    it, so pairs below the threshold are never shuffled.
    """
    # Lower the threshold slightly so floating-point error cannot drop a pair exactly on it.
    min_overlap = f"int(ceil({min_similarity * (1 - 1e-9)}D * size(words)))"
    prefix_words = f"slice(words, 1, size(words) - {min_overlap} + 1)"
    following_words = f"slice(words, at + 2, size(words) - {min_overlap} + 1 - at)"
    word_pairs = f"flatten(transform({prefix_words}, (a, at) -> transform({following_words}, b -> a || ' ' || b)))"
    allows_pairs = f"size(words) <= {MAX_PAIRED_WORDS}"
    requires_pairs = (
        f"{min_overlap} >= 2 AND size(words) <= {min_similarity * MAX_PAIRED_WORDS}"
    )

    def explode_keys(df: DataFrame, keys_expr: str) -> DataFrame:
        return df.selectExpr("*", f"explode({keys_expr}) AS key")

    all_comments = _sort_words_by_frequency(
        stack([sample_comments, capture_comments]), block_columns
    )
    sample_side = all_comments.filter("capture_id IS NULL").drop(
        "capture_id", "subject_id"
    )
    capture_side = all_comments.filter("capture_id IS NOT NULL").drop("wording")
    sample_side = explode_keys(
        sample_side,
        f"IF({allows_pairs}, {prefix_words} || {word_pairs}, {prefix_words})",
    )
    capture_side = explode_keys(
        capture_side, f"IF({requires_pairs}, {word_pairs}, {prefix_words})"
    )
    capture_side = capture_side.withColumnRenamed("words", "noted")
    candidate_pairs = skew_join(
        sample_side, capture_side, [*block_columns, "key"], ["wording"]
    )
    similarity = "size(array_intersect(words, noted)) / size(array_union(words, noted))"
    return candidate_pairs.selectExpr(
        *block_columns,
        "wording",
        "capture_id",
        "subject_id",
        f"{similarity} AS similarity",
    ).filter(col("similarity") >= min_similarity)


def _sort_words_by_frequency(df: DataFrame, block_columns: Sequence[str]) -> DataFrame:
    """Sort each row's ``words`` by ascending frequency in its block, dropping rows with none."""
    row_key = [*block_columns, "wording", "capture_id", "subject_id"]
    word_key = [*block_columns, "word"]
    words = checkpoint(df).selectExpr(*row_key, "explode(words) AS word")
    return checkpoint(
        null_safe_join(words, words.groupBy(*word_key).count(), word_key)
        .groupBy(*row_key)
        .agg(expr("sort_array(collect_list(struct(count, word))).word AS words"))
    )
