"""Greedy one-to-one matching: accept pairs from best to worst if both sides are still unmatched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, sort_array, struct, when

from samplelink.operators.keys import null_safe_join, masked_key, prefilter
from samplelink.operators.linkage import Linker
from samplelink.operators.ordering import OrderedGroups
from samplelink.operators.stacking import stack
from samplelink.workspace import checkpoint, checkpoint_to_table

# The score a pair gets for agreeing on each set of columns. Each weight is a distinct bit.
AGREEMENT_WEIGHTS = {4: ("locx", "locy"), 2: ("comments",), 1: ("weight",)}
MAX_AGREEMENT = sum(AGREEMENT_WEIGHTS)

MAX_BLOCK_PAIRS = 1_000


def match_one_to_one(
    linker: Linker,
    samples: DataFrame,
    block_columns: Sequence[str],
    max_block_pairs: int = MAX_BLOCK_PAIRS,
) -> DataFrame:
    """Link each sample to at most one candidate, and each capture to at most one sample.

    Pairs are ranked by ``match_tier``, then by descending ``agreement`` (see
    ``AGREEMENT_WEIGHTS``), then by the two ids. ``block_columns`` must be part of every link key,
    so that no pair spans blocks. Blocks of up to ``max_block_pairs`` pairs are matched by iterating
    over their pairs. Larger blocks get the same result without materializing the pairs.
    """
    block_columns = ["layout", *block_columns]
    search_results = linker.stored_search(samples).filter("candidate_count > 0")
    block_sizes = search_results.groupBy(*block_columns).agg(
        expr("sum(double(candidate_count)) AS pairs")
    )
    large_blocks = checkpoint(
        block_sizes.filter(f"pairs > {max_block_pairs}").drop("pairs")
    )
    if large_blocks.isEmpty():
        return _match_greedily(linker.candidates(search_results), block_columns)
    small_block_matches = _match_greedily(
        linker.candidates(
            null_safe_join(search_results, large_blocks, block_columns, "left_anti")
        ),
        block_columns,
    )
    return stack(
        [
            small_block_matches,
            *_match_by_class(
                linker,
                null_safe_join(
                    search_results, large_blocks, block_columns, "left_semi"
                ),
            ),
        ]
    )


def _match_greedily(pairs: DataFrame, block_columns: Sequence[str]) -> DataFrame:
    """Collect each small block's pairs into a sorted array and greedily accept them in order."""
    cost = lit(0)
    for weight, columns in AGREEMENT_WEIGHTS.items():
        columns_match = " AND ".join(f"{name} = capture.{name}" for name in columns)
        cost -= when(expr(columns_match), weight).otherwise(0)
    pair = struct("match_tier", cost.alias("cost"), "sample_id", "capture_id")
    accepted_pairs_expr = """
        aggregate(ranked, slice(ranked, 1, 0), (taken, pair) -> IF(
            exists(taken, t -> t.sample_id = pair.sample_id OR t.capture_id = pair.capture_id),
            taken,
            concat(taken, array(pair))))
    """
    return (
        pairs.groupBy(*block_columns)
        .agg(sort_array(collect_list(pair)).alias("ranked"))
        .selectExpr("layout", f"inline({accepted_pairs_expr})")
        .selectExpr(
            "layout", "sample_id", "capture_id", "match_tier", "-cost AS agreement"
        )
    )


def _match_by_class(linker: Linker, search_results: DataFrame) -> list[DataFrame]:
    """Match by equivalence class: rows sharing a link key and the values of one agreement score.

    All pairs in a class rank equally apart from their ids, so greedy matching pairs the n-th sample
    with the n-th capture. A class is ready once none of its members belongs to a higher-ranked
    class that still has both samples and captures. The best remaining classes are always ready, so
    there is at most one iteration per tier and score, regardless of the number of duplicates.
    """
    compared_columns = [
        name for columns in AGREEMENT_WEIGHTS.values() for name in columns
    ]
    candidates = prefilter(linker.pool, search_results, ["link_key"])
    shared_columns = ["layout", "link_key", "match_tier"]
    records = search_results.selectExpr(
        *shared_columns, "true AS is_sample", "sample_id AS id", *compared_columns
    ).union(
        candidates.selectExpr(
            *shared_columns,
            "false",
            "capture_id",
            *(f"capture.{name}" for name in compared_columns),
        )
    )
    columns_by_score = [
        [
            name
            for weight, columns in AGREEMENT_WEIGHTS.items()
            if score & weight
            for name in columns
        ]
        for score in range(MAX_AGREEMENT + 1)
    ]
    members = records.withColumn(
        "agreement", expr(f"explode(sequence(0, {MAX_AGREEMENT}))")
    )
    for weight, columns in AGREEMENT_WEIGHTS.items():
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        members = members.filter(f"agreement & {weight} = 0 OR {all_not_null}")
    members = members.withColumn(
        "class",
        struct("link_key", masked_key("agreement", columns_by_score).alias("values")),
    ).drop("link_key", *compared_columns)

    member_key = ["layout", "is_sample", "id"]
    class_rank = "struct(match_tier, -agreement)"
    matches = []
    while not (
        members := checkpoint_to_table(_filter_two_sided_classes(members))
    ).isEmpty():
        ranked = members.selectExpr(
            "class",
            f"{class_rank} > min({class_rank}) OVER (PARTITION BY {', '.join(member_key)}) AS waits",
        )
        ready_classes = (
            ranked.groupBy("class")
            .agg(expr("bool_or(waits) AS waits"))
            .filter("NOT waits")
        )
        pairs = checkpoint(
            _pair_by_rank(
                checkpoint(
                    null_safe_join(members, ready_classes, ["class"], "left_semi")
                )
            )
        )
        matches.append(pairs)
        matched_members = pairs.selectExpr(
            "layout", "stack(2, true, sample_id, false, capture_id)"
        )
        members = null_safe_join(
            members, matched_members.toDF(*member_key), member_key, "left_anti"
        )
    return matches


def _filter_two_sided_classes(members: DataFrame) -> DataFrame:
    classes = members.groupBy("class").agg(
        expr("min(is_sample) != max(is_sample) AS is_open")
    )
    return null_safe_join(members, classes.filter("is_open"), ["class"], "left_semi")


def _pair_by_rank(members: DataFrame) -> DataFrame:
    ordered_members = OrderedGroups.of(members, ["class", "is_sample"], ["id"])
    return (
        ordered_members.with_number("place")
        .rows.groupBy("class", "place", "layout", "match_tier", "agreement")
        .agg(
            expr("min(IF(is_sample, id, NULL)) AS sample_id"),
            expr("min(IF(is_sample, NULL, id)) AS capture_id"),
        )
        .dropna(subset=["sample_id", "capture_id"])
        .select("layout", "sample_id", "capture_id", "match_tier", "agreement")
    )
