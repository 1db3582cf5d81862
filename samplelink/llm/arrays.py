"""Built-in array expressions, arranged so that their cost stays near linear in a text's length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    element_at,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK_SIZE = 128
CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly ``columns`` so that the optimizer cannot copy them into later expressions."""
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline_outer(array(struct(*fields))))


def indices(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Like Python's ``range``, which is empty where ``sequence`` would count downwards."""
    start = lit(start)
    return when(stop > start, sequence(start, stop - 1, lit(step))).otherwise(array())


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each of the integer ``values``, all earlier ones folded by ``combine``, starting at 0.

    Appending copies an array, so long ones are scanned in blocks and then across the blocks.
    """

    def scan(items: Column, first: Column) -> Column:
        return aggregate(
            items,
            array(first),
            lambda done, item: array_append(done, combine(element_at(done, -1), item)),
            lambda done: F.slice(done, 1, size(done) - 1),
        )

    def cut(items: Column) -> Column:
        return transform(
            indices(0, size(items), SCAN_BLOCK_SIZE),
            lambda first: transform(
                indices(first, least(first + SCAN_BLOCK_SIZE, size(items))),
                lambda at: items[at],
            ),
        )

    def across(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return let(let(values, cut), across)


def pieces(text: Column) -> Column:
    """``text`` in pieces of ``PIECE_CHARS`` code points, for ``excerpt``."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def chunked_substring(text_pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end``, without walking the text from its beginning."""
    first = (start / CHUNK_CHARS).cast("int")
    last = (end / CHUNK_CHARS).cast("int")
    covering = transform(indices(first, last + 1), lambda at: get(text_pieces, at))
    return substring(array_join(covering, ""), start % CHUNK_CHARS + 1, end - start)
