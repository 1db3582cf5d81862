"""Deduplicate vials by id and flag duplicates that have conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from samplelink.operators.cleaning import normalize_text
from samplelink.operators.keys import (
    null_safe_join,
    bloom_might_contain,
    nulls_last_key,
)
from samplelink.workspace import checkpoint_to_table

CONFLICT_COLUMNS = ("year", "comments")
DEDUP_ORDER = ("capture_id", "vial_number", "sample_time", "subject_id")


def deduplicate(
    vials: DataFrame, conflict_on: Sequence[str] = CONFLICT_COLUMNS
) -> DataFrame:
    """Keep one row per normalized vial id, or all its rows if they differ in ``conflict_on``.

    Conflicting rows are flagged with ``problem_duplicate``. Comparisons are null-safe, both for the
    id and for the compared columns. When one row is kept, it is the first by ``DEDUP_ORDER`` and
    then by all other columns, so the result does not depend on input order.

    Null and placeholder ids are heavily skewed, so no task ever holds a whole group: conflicts are
    detected by partial aggregation, and the conflicting rows are fetched with a split join. Ids are
    counted first so that almost all rows with a unique id skip the shuffle. ``vials`` is scanned
    more than once and should be cheap to read.
    """
    vials = normalize_text(vials)
    duplicate_ids = checkpoint_to_table(
        vials.groupBy("vial_id").count().filter("count > 1").drop("count")
    )
    might_be_duplicate = bloom_might_contain(
        vials, duplicate_ids, ["vial_id"], duplicate_ids.count()
    )
    unique_vials = vials.filter(~might_be_duplicate).withColumn(
        "problem_duplicate", lit(False)
    )
    return unique_vials.unionByName(
        _resolve_duplicates(
            checkpoint_to_table(vials.filter(might_be_duplicate)), conflict_on
        )
    )


def _resolve_duplicates(vials: DataFrame, conflict_on: Sequence[str]) -> DataFrame:
    value_columns = [name for name in vials.columns if name != "vial_id"]
    sort_columns = [
        name
        for name in dict.fromkeys([*DEDUP_ORDER, *value_columns])
        if name not in conflict_on
    ]
    conflict_values = struct(*conflict_on).alias("claim")
    # The conflict values come first in the struct that selects the row to keep, so both branches
    # below use the same aggregates and Spark shuffles them only once.
    groups = vials.groupBy("vial_id").agg(
        F.min(
            struct(conflict_values, nulls_last_key(*sort_columns).alias("rest"))
        ).alias("first"),
        F.max(conflict_values).alias("last_claim"),
    )
    deduplicated = groups.filter("first.claim = last_claim").selectExpr(
        "vial_id",
        "first.claim.*",
        *(f"first.rest.{name}" for name in sort_columns),
        "false AS problem_duplicate",
    )
    conflicting_ids = groups.filter("first.claim != last_claim").select("vial_id")
    conflicts = null_safe_join(vials, conflicting_ids, ["vial_id"], "left_semi")
    return conflicts.withColumn("problem_duplicate", lit(True)).unionByName(
        deduplicated
    )
