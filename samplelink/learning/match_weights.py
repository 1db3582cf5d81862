"""Unsupervised estimation of per-field match weights for record linkage.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969), fitted by
expectation-maximization (EM). The fit depends only on the number of pairs with each agreement
pattern, so Spark counts the patterns once and EM iterates over those 64 counts.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from samplelink.operators.keys import null_safe_join, masked_key, prefilter
from samplelink.operators.linkage import get_linkable_captures
from samplelink.plans.sheets.standardizing import samples_standardized
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import DETAILED_LAYOUTS, OBSERVER_DAY_KEY
from samplelink.workspace import checkpoint

COMPARISON_FIELDS = ("tag_left", "tag_right", "locx", "locy", "weight", "comments")
LOWEST, HIGHEST = 0.0001, 0.9999

# Up to this many comparisons per capture are cheaper than shuffling it once for every pattern.
MAX_DIRECT_COMPARISONS = 200


def count_agreement_patterns(
    samples: DataFrame,
    captures: DataFrame,
    blocking_keys: Sequence[str],
    fields: Sequence[str],
    max_direct: int = MAX_DIRECT_COMPARISONS,
) -> list[int]:
    """Count within-block pairs by agreement pattern, where bit i means ``fields[i]`` agrees.

    Only blocks of up to ``max_direct`` samples are compared pairwise, which bounds the work per
    capture. Pairs in larger blocks are counted exactly without being materialized.
    """
    samples = samples.select(*blocking_keys, *fields).dropna(subset=blocking_keys)
    captures = captures.select(*blocking_keys, *fields)
    large_blocks = checkpoint(
        samples.groupBy(*blocking_keys).count().filter(f"count > {max_direct}")
    )
    counts = Counter()
    if not large_blocks.isEmpty():
        large_block_samples = null_safe_join(
            samples, large_blocks, blocking_keys, "left_semi"
        )
        counts += _count_by_groups(
            large_block_samples,
            prefilter(captures, large_blocks, blocking_keys),
            blocking_keys,
            fields,
        )
        samples = null_safe_join(samples, large_blocks, blocking_keys, "left_anti")
    counts += _count_by_pairs(samples, captures, blocking_keys, fields)
    return [counts[pattern] for pattern in range(2 ** len(fields))]


def _build_bitmask_sql(conditions: Sequence[str]) -> str:
    return " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def _count_by_pairs(
    samples: DataFrame,
    captures: DataFrame,
    blocking_keys: Sequence[str],
    fields: Sequence[str],
) -> Counter:
    pairs = samples.join(
        captures.select(*blocking_keys, struct(*fields).alias("capture")),
        list(blocking_keys),
    )
    pattern_sql = _build_bitmask_sql([f"{name} = capture.{name}" for name in fields])
    return Counter(dict(pairs.groupBy(expr(pattern_sql)).count().collect()))


def _count_by_groups(
    samples: DataFrame,
    captures: DataFrame,
    blocking_keys: Sequence[str],
    fields: Sequence[str],
) -> Counter:
    """Count agreement patterns from group sizes, without materializing the pairs.

    Group sizes give the number of pairs that agree on at least each subset of the fields.
    Inclusion-exclusion then gives the number that agree on exactly that subset.
    """
    patterns = range(2 ** len(fields))
    subsets = [
        [name for bit, name in enumerate(fields) if mask >> bit & 1]
        for mask in patterns
    ]
    null_mask_sql = _build_bitmask_sql([f"{name} IS NULL" for name in fields])
    subset_counts = (
        samples.selectExpr("*", "true AS is_sample")
        .union(captures.selectExpr("*", "false"))
        .withColumn("subset", expr(f"explode(sequence(0, {patterns[-1]}))"))
        .filter(f"subset & ({null_mask_sql}) = 0")
        .groupBy(*blocking_keys, "subset", masked_key("subset", subsets))
        .agg(
            expr(
                "CAST(count_if(is_sample) AS decimal(18)) * count_if(NOT is_sample) AS pairs"
            )
        )
        .groupBy("subset")
        .sum("pairs")
    )
    counts = Counter(
        {subset: int(n_pairs) for subset, n_pairs in subset_counts.collect()}
    )
    for bit in (1 << position for position in range(len(fields))):
        for pattern in patterns:
            if not pattern & bit:
                counts[pattern] -= counts[pattern | bit]
    return counts


def fit_weights(
    counts: Sequence[int], iterations: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate the per-field m and u probabilities and the proportion of matches with EM."""
    field_count = len(counts).bit_length() - 1
    pair_counts = np.array(counts, dtype=float)
    agreement = np.arange(len(counts))[:, None] >> np.arange(field_count) & 1

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(agreement, rates, 1 - rates).prod(axis=1)

    def update_rates(weights: np.ndarray, rates: np.ndarray) -> np.ndarray:
        return (
            (weights @ agreement / weights.sum()).clip(LOWEST, HIGHEST)
            if weights.any()
            else rates
        )

    m_prob = np.full(field_count, 0.9)
    u_prob = np.full(field_count, 0.1)
    match_share = 0.1
    for _ in range(iterations):
        joint_prob = match_share * likelihood(m_prob)
        posterior = joint_prob / (joint_prob + (1 - match_share) * likelihood(u_prob))
        match_share = np.average(posterior, weights=pair_counts).clip(LOWEST, HIGHEST)
        m_prob = update_rates(pair_counts * posterior, m_prob)
        u_prob = update_rates(pair_counts * (1 - posterior), u_prob)
    return m_prob, u_prob, float(match_share)


def link_match_weights(
    spark: SparkSession, source: Source, *, iterations: int = 20
) -> DataFrame:
    """Estimate how often each field agrees in true links (``m_prob``) and by chance (``u_prob``).

    Uses every pair of a detailed sample and a capture with the same grid, day and observer. A field
    with a high m/u ratio makes a good tie-breaker. Returns no rows if there are no pairs.
    """
    samples = samples_standardized(spark, source, layouts=DETAILED_LAYOUTS)
    captures = get_linkable_captures(read_table(spark, pinned(source), "captures"))
    counts = count_agreement_patterns(
        samples, captures, OBSERVER_DAY_KEY, COMPARISON_FIELDS
    )
    schema = "field_name string, m_prob double, u_prob double, match_share double"
    if not any(counts):
        return spark.createDataFrame([], schema)
    m_prob, u_prob, match_share = fit_weights(counts, iterations)
    columns = dict(
        field_name=COMPARISON_FIELDS,
        m_prob=m_prob,
        u_prob=u_prob,
        match_share=[match_share] * len(COMPARISON_FIELDS),
    )
    return spark.createDataFrame(pa.table(columns), schema)
