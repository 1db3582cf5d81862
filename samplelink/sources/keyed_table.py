"""Upserts and deletes on plain Parquet, whose files are immutable."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from samplelink.operators.keys import first_per_key, null_safe_join
from samplelink.workspace import (
    SUCCESS_MARKER_OPTIONS,
    is_committed,
    list_names,
    get_total_bytes,
)


class KeyedTable:
    """A merge-on-read table in which a merge replaces all rows for the keys it contains.

    The folder holds versioned Parquet subfolders (parts): a snapshot, then one delta per merge.
    A merge writes only the changes and becomes visible once Spark commits the write, so an
    interrupted merge leaves the table unchanged. When there are more than ``compact_after`` parts,
    the latest ones are compacted into one. A large part, such as the snapshot, is not rewritten
    until the later parts add up to its size. Superseded parts are never read again. Only one writer
    at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.compact_after = compact_after

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        parts = self._parts()
        return _parse_version(parts[-1]) if parts else 0

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Return the current rows."""
        if not (parts := self._parts()):
            raise FileNotFoundError(f"{self.path} holds no table")
        return self._newest(parts).filter("NOT _removed").drop("_removed")

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``lookup_df``.

        Files are sorted by key, so a range filter on the first key column lets the scan skip data.
        """
        keys_df = lookup_df.select(*self.key)
        leading_key = col(self.key[0])
        min_key, max_key, has_nulls = keys_df.agg(
            F.min(leading_key), F.max(leading_key), F.max(leading_key.isNull())
        ).first()
        in_range = leading_key.between(min_key, max_key)
        pruned_df = self.read().filter(
            in_range | leading_key.isNull() if has_nulls else in_range
        )
        return null_safe_join(pruned_df, keys_df.distinct(), self.key, "left_semi")

    def merge(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete the keys in ``removed``."""
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.selectExpr(*self.key, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, "changes" if self.exists() else "snapshot")
        if len(parts := self._parts()) > max(self.compact_after, 1):
            self._compact(parts)

    def merge_first(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Keep the first row per key by ``order_by``, across the stored rows and ``df``.

        This is idempotent, and the result does not depend on batching or merge order.
        """
        candidates_df = df.withColumn("_is_new", lit(True))
        if self.exists():
            existing_df = self.rows_of(df).withColumn("_is_new", lit(False))
            candidates_df = candidates_df.unionByName(existing_df)
        deduplicated_df = first_per_key(candidates_df, self.key, [*order_by, "_is_new"])
        self.merge(deduplicated_df.filter("_is_new").drop("_is_new"))

    def _newest(self, parts: Sequence[str]) -> DataFrame:
        """Return each key's rows and tombstones from the last of ``parts`` that contains it."""
        paths = [f"{self.path}/{name}" for name in parts]
        df = self.spark.read.parquet(*paths)
        if len(paths) > 1:
            changes_df = self.spark.read.schema(df.schema).parquet(*paths[1:])
            latest_versions_df = changes_df.groupBy(*self.key).agg(
                F.max("_version").alias("_newest")
            )
            df = null_safe_join(df, latest_versions_df, self.key).filter(
                "_newest IS NULL OR _version = _newest"
            )
        return df.drop("_version", "_newest")

    def _compact(self, parts: Sequence[str]) -> None:
        """Compact all parts starting at the oldest that is no larger than its successors combined.

        If there is no such part, compact the last two.
        """
        sizes = [get_total_bytes(self.spark, f"{self.path}/{name}") for name in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(eligible_indices, len(parts) - 2)
        compacted_df = self._newest(parts[start:])
        if start == 0:
            self._commit(compacted_df.filter("NOT _removed"), "snapshot")
        else:
            self._commit(
                compacted_df, f"changes-since-{_parse_version(parts[start - 1])}"
            )

    def _commit(self, df: DataFrame, part_type: str) -> None:
        version = self.version() + 1
        sorted_df = df.withColumn("_version", lit(version)).sortWithinPartitions(
            *self.key
        )
        writer = sorted_df.write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.path}/{version:09}-{part_type}", mode="overwrite")

    def _parts(self) -> list[str]:
        """List the latest committed snapshot and the committed deltas after it, oldest first."""
        parts, max_version = [], inf
        for name in reversed(list_names(self.spark, self.path)):
            if _parse_version(name) <= max_version and is_committed(
                self.spark, f"{self.path}/{name}"
            ):
                parts.insert(0, name)
                if name.endswith("snapshot"):
                    break
                if base_version := name.partition("-since-")[2]:
                    max_version = int(base_version)
        return parts


def _parse_version(part_name: str) -> int:
    """Return the version prefix of a part's name, or 0 for an unrelated file."""
    prefix = part_name.partition("-")[0]
    return int(prefix) if prefix.isdecimal() else 0
