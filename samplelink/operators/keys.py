"""Skew-resistant joins, filters and aggregations by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    count,
    expr,
    get,
    lit,
    min_by,
    octet_length,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_HASHES = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# Bloom filters are capped at 32 MB. All bits for a key fall in the same 64-bit word.
MAX_FILTER_WORDS = 4 << 20
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
WORDS_PER_PAGE = 4096

# Above this many keys, even the largest filter has a false positive rate over 50%.
MAX_FILTER_KEYS = 32 * MAX_FILTER_WORDS

ROWS_PER_SALT = 32
MAX_SALT_BUCKETS = 100_000


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality. Key types must match.

    The keys are compared as one struct, preceded by its hash so that sorting mostly compares
    integers. This also forces a separate shuffle of ``table`` even if it was just grouped by these
    keys. That matters because adaptive query execution (AQE) only splits a skewed key across tasks
    when both sides come directly from a shuffle.
    """
    join_key = _build_join_key(rows, table, keys)
    value_columns = [name for name in table.columns if name not in keys]
    left_df = rows.selectExpr("*", f"xxhash64({join_key}) AS _hash")
    right_df = table.selectExpr(
        f"xxhash64({join_key}) AS _key_hash", f"{join_key} AS _key", *value_columns
    )
    join_condition = expr(f"_hash = _key_hash AND {join_key} = _key")
    return left_df.join(right_df, join_condition, how).drop(
        "_hash", "_key_hash", "_key"
    )


def skew_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Run an inner ``null_safe_join`` with salted hot keys, for jobs that need every matching pair.

    A key that is frequent on both sides produces a large output from a small input, which AQE
    cannot anticipate. The ``rows`` of such a key are therefore salted by hashing ``salt_columns``,
    and its ``partners`` are replicated to every salt bucket. ``rows`` should be cheap to read.
    """
    hot_keys = rows.groupBy(*keys).count().filter(f"count > {ROWS_PER_SALT}")
    if hot_keys.isEmpty():
        return null_safe_join(rows, partners.hint("merge"), keys, "inner")
    bucket_counts = hot_keys.selectExpr(
        *keys, f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALT_BUCKETS}) AS _lanes"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_count = null_safe_join(df, bucket_counts, keys).fillna(
            {"_lanes": 1}
        )
        return with_bucket_count.withColumn("_lane", expr(salt_expr)).drop("_lanes")

    salted_df = add_salt(rows, f"pmod(xxhash64({', '.join(salt_columns)}), _lanes)")
    replicated_df = add_salt(partners, "explode(sequence(0, _lanes - 1))")
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_lane"], "inner"
    ).drop("_lane")


def prefilter(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximately filter ``rows`` to the ``keys`` present in ``wanted``, ahead of an exact join.

    ``wanted`` is counted first and should be cheap to read. If it is small, its key hashes are
    broadcast; otherwise a Bloom filter is used. False positives may remain, but ``rows`` is only
    shuffled when there are too many keys for a Bloom filter.
    """
    n_keys = wanted.count()
    if n_keys > MAX_FILTER_KEYS:
        return null_safe_join(rows, wanted.select(*keys).distinct(), keys, "left_semi")
    if n_keys > MAX_BROADCAST_HASHES:
        return rows.filter(bloom_might_contain(rows, wanted, keys, n_keys))
    hash_expr = f"xxhash64({_build_join_key(rows, wanted, keys)})"
    key_hashes = broadcast(wanted.selectExpr(f"{hash_expr} AS _wanted"))
    return rows.join(key_hashes, expr(f"{hash_expr} = _wanted"), "left_semi")


def bloom_might_contain(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], n_keys: int
) -> Column:
    """Build a Bloom filter predicate that tests whether the ``keys`` of ``rows`` are in ``wanted``.

    It has no false negatives, is never null, and gives the same result for equal keys under
    null-safe equality. ``n_keys``, the size of ``wanted``, only affects the false positive rate.
    """
    n_words = min(n_keys // KEYS_PER_WORD + WORDS_PER_PAGE, MAX_FILTER_WORDS)
    hash_expr = f"xxhash64({_build_join_key(rows, wanted, keys)})"
    word_index = expr(
        f"int(shiftrightunsigned({hash_expr}, {6 * BITS_PER_KEY}) % {n_words})"
    )
    bit_positions = [
        f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    ]
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    zero_words = wanted.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitset = (
        zero_words.union(wanted.select(word_index, bitmask))
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .groupBy(expr(f"word div {WORDS_PER_PAGE} AS page"))
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .agg(expr("flatten(sort_array(collect_list(struct(page, words))).words)"))
    )
    return bitmask.bitwiseAND(bitwise_not(get(bitset.scalar(), word_index))) == 0


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast size in bytes of a cheap-to-read ``table``."""
    row_bytes = _estimate_bytes(struct("*"), table.schema)
    return tuple(table.agg(count("*"), zeroifnull(F.sum(row_bytes))).first())


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        element_sizes = transform(
            value, lambda element: _estimate_bytes(element, kind.elementType)
        )
        array_bytes = aggregate(element_sizes, slot_bytes, lambda acc, size: acc + size)
        return slot_bytes + zeroifnull(array_bytes)
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    return slot_bytes


def _build_join_key(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> str:
    """The keys as one struct. Equal values of different types would hash differently."""
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_keys := [
        name for name in keys if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"the keys {mismatched_keys} have different types on the two sides"
        )
    return f"struct({', '.join(keys)})"


def masked_key(selector: str, column_sets: Sequence[Sequence[str]]) -> Column:
    """Build a composite key from the entry of ``column_sets`` indexed by the ``selector`` column.

    Columns outside that set are null, so rows exploded over the indices can be grouped or joined
    on many different keys in a single shuffle.
    """
    fields = []
    for name in dict.fromkeys(name for columns in column_sets for name in columns):
        set_indices = [
            str(index) for index, columns in enumerate(column_sets) if name in columns
        ]
        if len(set_indices) == len(column_sets):
            fields.append(name)
        else:
            fields.append(
                f"IF({selector} IN ({', '.join(set_indices)}), {name}, NULL) AS {name}"
            )
    return expr(f"struct({', '.join([*fields, selector])})")


def nulls_last_key(*expressions: str) -> Column:
    """Build a single sort key that orders by the SQL ``expressions``, ascending with nulls last."""
    fields = ", ".join(
        f"({expression}) IS NULL, {expression}" for expression in expressions
    )
    return expr(f"struct({fields})")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions ``order_by`` with nulls last.

    This is an aggregation, so each task shuffles only one row per key regardless of input size.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_columns), nulls_last_key(*order_by)).alias(
        "_first"
    )
    output_columns = [
        name if name in keys else f"_first.{name}" for name in rows.columns
    ]
    return rows.groupBy(*keys).agg(first_row).selectExpr(*output_columns)


def descending_time_key(timestamp: str) -> str:
    """Return a SQL sort key that orders the TIMESTAMP_NTZ ``timestamp`` from latest to earliest."""
    return f"TIMESTAMP_NTZ'1970-01-01 00:00:00' - {timestamp}"
