"""Partition a database table into key ranges with equal row counts, regardless of key skew.

With equal-width ranges, a single outlier id puts nearly all rows into one task. Instead, the
database builds a histogram of its keys, oversized buckets are subdivided, and the range boundaries
are derived from that histogram. Only counts leave the database, a few dozen per range.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from math import ceil
from typing import NamedTuple

ALL_ROWS_PREDICATE = "1 = 1"

# Boundaries fall between buckets, so a range deviates from its target size by at most this fraction.
BUCKET_FRACTION = 1 / 16
MIN_BUCKET_ROWS = 16

# Each pass narrows an oversized bucket by at least this factor, so 11 passes resolve any 64-bit key.
MIN_FAN_OUT = 64


class Bucket(NamedTuple):
    """A histogram bucket's min key, max key and row count. Both bounds are ``None`` for null keys."""

    lowest: int | None
    highest: int | None
    rows: int


@dataclass(frozen=True)
class KeyRangePlanner:
    """Plans a partitioned read of ``relation``. ``ask`` runs a SQL query against its database."""

    ask: Callable[[str], Sequence[tuple]]
    relation: str
    connections: int

    def count(self, condition: str = ALL_ROWS_PREDICATE) -> int:
        return int(
            self.ask(f"SELECT COUNT(*) AS n FROM {self.relation} WHERE {condition}")[0][
                0
            ]
        )

    def predicates(
        self, keys: Sequence[str], num_ranges: int, condition: str = ALL_ROWS_PREDICATE
    ) -> list[str]:
        """Return about ``num_ranges`` SQL predicates that evenly split the rows matching ``condition``.

        ``keys`` are integer columns. Rows are partitioned by the first key; a value (or null) with
        too many rows for one range is subpartitioned by the next. Every possible row matches
        exactly one predicate, so rows inserted after planning are not lost.
        """
        if not keys or num_ranges < 2:
            return [ALL_ROWS_PREDICATE]
        buckets = self.histogram(keys[0], num_ranges, condition)
        target_rows = sum(bucket.rows for bucket in buckets) / num_ranges
        partitions = _merge_buckets(buckets, target_rows)
        bounds = [None, *(partition.lowest for partition in partitions[1:]), None]
        predicates = []
        for partition, start, end in zip(partitions, bounds, bounds[1:]):
            predicate = _range_predicate(keys[0], start, end)
            sub_predicates = self.predicates(
                keys[1:],
                round(partition.rows / target_rows),
                f"{condition} AND {predicate}",
            )
            predicates += [
                predicate if sub == ALL_ROWS_PREDICATE else f"{predicate} AND {sub}"
                for sub in sub_predicates
            ]
        return predicates or [ALL_ROWS_PREDICATE]

    def histogram(
        self, key: str, num_ranges: int, condition: str = ALL_ROWS_PREDICATE
    ) -> list[Bucket]:
        """Return ascending buckets, nulls first, each a small fraction of a range or a single value."""
        ((min_key, max_key, non_null_rows, total_rows),) = self.ask(
            f"SELECT {_key_stats_sql(key)}, COUNT(*) AS total FROM {self.relation} WHERE {condition}"
        )
        max_bucket_rows = max(
            int(total_rows) / num_ranges * BUCKET_FRACTION, MIN_BUCKET_ROWS
        )

        def needs_split(bucket: Bucket) -> bool:
            return bucket.rows > max_bucket_rows and bucket.lowest < bucket.highest

        def refine_bucket(bucket: Bucket) -> list[Bucket]:
            fan_out = max(2 * ceil(bucket.rows / max_bucket_rows), MIN_FAN_OUT)
            return (
                self._split(key, bucket, fan_out, condition)
                if needs_split(bucket)
                else [bucket]
            )

        buckets = (
            [Bucket(int(min_key), int(max_key), int(non_null_rows))]
            if non_null_rows
            else []
        )
        with ThreadPoolExecutor(self.connections) as pool:
            while any(map(needs_split, buckets)):
                buckets = list(chain.from_iterable(pool.map(refine_bucket, buckets)))
        return (
            [Bucket(None, None, int(total_rows - non_null_rows)), *buckets]
            if total_rows > non_null_rows
            else buckets
        )

    def _split(
        self, key: str, bucket: Bucket, fan_out: int, condition: str
    ) -> list[Bucket]:
        width = (bucket.highest - bucket.lowest) // fan_out + 1
        # Unlike division, this cannot overflow and behaves the same in every SQL dialect.
        bucket_expr = f"{key} - {{fn MOD({key}, {width})}}"
        bucket_stats = self.ask(
            f"SELECT {_key_stats_sql(key)} FROM {self.relation} WHERE {condition} "
            f"AND {key} BETWEEN {bucket.lowest} AND {bucket.highest} GROUP BY {bucket_expr}"
        )
        return sorted(Bucket(*map(int, row)) for row in bucket_stats)


def _key_stats_sql(key: str) -> str:
    return f"MIN({key}) AS lowest, MAX({key}) AS highest, COUNT({key}) AS keyed"


def _merge_buckets(buckets: Sequence[Bucket], target_rows: float) -> list[Bucket]:
    """Merge adjacent buckets whose midpoints fall in the same interval of ``target_rows`` rows."""
    merged, cumulative_rows = {}, 0
    for bucket in buckets:
        index = (cumulative_rows + bucket.rows / 2) // target_rows
        lowest, _, rows = merged.get(index, bucket._replace(rows=0))
        merged[index] = Bucket(lowest, bucket.highest, rows + bucket.rows)
        cumulative_rows += bucket.rows
    return list(merged.values())


def _range_predicate(key: str, start: int | None, end: int | None) -> str:
    """Build the predicate for ``[start, end)``, where ``None`` is unbounded. Nulls sort first."""
    if start is None:
        return (
            ALL_ROWS_PREDICATE if end is None else f"({key} < {end} OR {key} IS NULL)"
        )
    return f"{key} >= {start}" if end is None else f"{key} >= {start} AND {key} < {end}"
