"""A size-bounded Bloom filter over a table's keys, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# The size of one Spark bitmap. All bits for a key are set in the same bitmap.
BITMAP_BITS = 1 << 15
MAX_BITMAPS = 1 << 14
BITS_PER_KEY = 16
NUM_HASHES = 3

# Above this many keys, even the largest filter (64 MB) has a false positive rate of about 50%.
MAX_KEYS = MAX_BITMAPS * BITMAP_BITS // 2


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``table`` and non-matches.

    There are no false negatives, and ``keys`` are compared with null-safe equality. The keys must
    have the same types on both sides. ``n_keys``, the table's size, affects only the false positive
    rate.
    """
    if n_keys > MAX_KEYS:
        return rows, rows.limit(0)
    n_bitmaps = min(n_keys * BITS_PER_KEY // BITMAP_BITS + 1, MAX_BITMAPS)
    key_hash = xxhash64(*keys).alias("_hashed")
    bitmap_id = pmod("_hashed", lit(n_bitmaps))
    bit_positions = [
        pmod(xxhash64("_hashed", lit(i)), lit(BITMAP_BITS)) for i in range(NUM_HASHES)
    ]
    # Repartition the hashes first; otherwise every task would build and shuffle all the bitmaps.
    hashes_df = (
        table.select(key_hash).withColumn("_number", bitmap_id).repartition("_number")
    )
    bitmaps_df = (
        hashes_df.select("_number", explode(array(*bit_positions)).alias("bit"))
        .groupBy("_number")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )
    probed_df = rows.select("*", key_hash).join(
        broadcast(bitmaps_df), bitmap_id == col("_number"), "left"
    )
    might_contain = least(*map(_get_bit, bit_positions)).eqNullSafe(1)
    temp_cols = ("_hashed", "_number", "_bitmap")
    return probed_df.filter(might_contain).drop(*temp_cols), probed_df.filter(
        ~might_contain
    ).drop(*temp_cols)


def _get_bit(position: Column) -> Column:
    position = position.cast("int")
    byte = substring("_bitmap", shiftright(position, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8)
