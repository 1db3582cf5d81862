"""Apply edits (upserts and deletes) to captures, and diff two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from samplelink.operators.keys import (
    first_per_key,
    bloom_might_contain,
    descending_time_key,
)
from samplelink.schemas import CAPTURE_COLUMNS
from samplelink.workspace import checkpoint_to_table

# Latest edit first, with ties broken by highest id; ``~`` reverses an integer's sort order.
EDIT_ORDER = (descending_time_key("edited_at"), "~edit_id")

_INVALID_REASON_SQL = """
    CASE WHEN capture_id IS NULL THEN 'no_capture_id'
         WHEN edited_at IS NULL THEN 'no_edit_time'
         WHEN edit_kind IS NULL OR edit_kind NOT IN ('upsert', 'delete') THEN 'unknown_kind' END
"""


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    return edits.filter(f"{_INVALID_REASON_SQL} IS NULL")


def get_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct edits that cannot be applied, with a ``reason`` column."""
    return (
        edits.withColumn("reason", expr(_INVALID_REASON_SQL))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each capture."""
    return first_per_key(filter_valid_edits(edits), ["capture_id"], EDIT_ORDER)


def get_upserted_captures(edits: DataFrame) -> DataFrame:
    """Return the capture rows from the upserts in ``edits``."""
    return edits.filter("edit_kind = 'upsert'").select(*CAPTURE_COLUMNS)


def get_edited_versions(originals: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every version of the edited captures: ``originals`` plus the upserts in ``edits``."""
    return originals.selectExpr(*CAPTURE_COLUMNS).union(get_upserted_captures(edits))


def split_by_capture_ids(
    captures: DataFrame, capture_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``captures`` into rows whose id may be in ``capture_ids`` and all remaining rows.

    The split uses a Bloom filter, so only the ids are shuffled and the first part may include a few
    false positives. That part is checkpointed so that downstream steps share a single scan. The
    second part is as cheap to read as ``captures``.
    """
    captures = captures.select(*CAPTURE_COLUMNS)
    might_match = bloom_might_contain(
        captures, capture_ids, ["capture_id"], capture_ids.count()
    )
    return checkpoint_to_table(captures.filter(might_match)), captures.filter(
        ~might_match
    )


def apply_edits(captures: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest_edits`` to ``captures``.

    This shuffles all of ``captures``, so narrow them down with ``split_by_capture_ids`` first.
    """
    unedited = captures.join(latest_edits, "capture_id", "left_anti").select(
        *CAPTURE_COLUMNS
    )
    return unedited.union(get_upserted_captures(latest_edits))


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with the non-key columns in ``old`` and ``new`` structs.

    A struct is null if the key is absent from that side. Keys must be unique and not null.
    """
    value_columns_sql = ", ".join(name for name in new.columns if name not in key)
    before = old.selectExpr(*key, f"struct({value_columns_sql}) AS old")
    after = new.selectExpr(*key, f"struct({value_columns_sql}) AS new")
    return before.join(after, list(key), "full").filter("NOT old <=> new")


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two keyless tables, with both counts.

    Comparison is null-safe. Counts are partially aggregated before the shuffle, so heavily
    duplicated rows do not cause skew.
    """
    combined = old.selectExpr("*", "1L AS _old", "0L AS _new").unionByName(
        new.selectExpr("*", "0L AS _old", "1L AS _new")
    )
    counts = F.sum("_old").alias("old_count"), F.sum("_new").alias("new_count")
    return combined.groupBy(*old.columns).agg(*counts).filter("old_count != new_count")
