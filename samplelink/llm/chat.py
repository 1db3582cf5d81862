"""Format conversations with a loss mask for training, and parse the formatted output."""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, length, lit

from samplelink.llm.batches import Batches
from samplelink.llm.chat_template import (
    CLOSER,
    OPENER,
    Turn,
    parse,
    render_turn,
    unescape,
)
from samplelink.llm.cluster import (
    join_lookup,
    map_partitions,
    materialize,
    text_or_empty,
)
from samplelink.operators.ordering import OrderedGroups

TURN_ORDER = ["turn", "role", "text"]

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "said": pa.string(),
        "masked": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``is_whole``. The spans are
    zero-based, end-exclusive code point offsets of the content of ``loss_roles``. A conversation of
    up to ``part_chars`` before escaping produces a single row. Longer ones are split at turn
    boundaries into parts of about that size, which are formatted in parallel. Part numbers start at
    0 and may have gaps after a very long turn. Nothing is truncated.

    A null role or text is treated as empty. Rows are sorted by turn (nulls last), role and text,
    and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Empty input returns
    no rows, and other columns are ignored.
    """

    def format_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        partition_cols = ["conv_id", "part"]
        sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, *sort_cols
        )
        formatted_df = map_partitions(
            sorted_df, partial(_format_parts, loss_roles), FORMATTED_SCHEMA
        )
        return formatted_df.withColumn("is_whole", lit(is_whole))

    sort_cols = [asc_nulls_last(name) for name in TURN_ORDER]
    turns_df = turns.select(
        col("conv_id").cast("long"), "turn", text_or_empty("role"), text_or_empty()
    )
    turns_df = turns_df.withColumn("part", lit(0))
    turn_chars = length("role") + length("text") + len(f"{OPENER}\n{CLOSER}")
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_chars).alias("size"))
    oversized_df = materialize(
        sizes_df.filter(col("size") > part_chars).select("conv_id")
    )
    if oversized_df.isEmpty():
        return format_turns(turns_df, is_whole=True)
    short_df, long_df = (
        join_lookup(turns_df, oversized_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    ordered_groups = OrderedGroups.of(
        long_df, ["conv_id"], TURN_ORDER, max_group_rows=0
    )
    cumulative_df = ordered_groups.with_running_total("reach", turn_chars).rows
    parts_df = cumulative_df.withColumn(
        "part", floor((col("reach") - turn_chars) / part_chars)
    ).drop("reach")
    return format_turns(short_df, is_whole=True).union(
        format_turns(parts_df, is_whole=False)
    )


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Rows may be in any order and are
    parsed without a shuffle. Partial SHA-256 digests cannot be merged, so the parsed parts of a
    split conversation are then streamed through a single task that only hashes them.
    """
    whole_df, split_df = (
        formatted.filter(condition).select(*FORMATTED_SCHEMA.names)
        for condition in ("is_whole", "NOT is_whole")
    )
    parts_df = map_partitions(split_df, _parse_parts, PARSED_SCHEMA).repartition(
        "conv_id"
    )
    parts_df = parts_df.sortWithinPartitions("conv_id", "part")
    summary_df = map_partitions(
        whole_df,
        lambda batches: _hash_conversations(_parse_parts(batches)),
        SUMMARY_SCHEMA,
    )
    return summary_df.union(
        map_partitions(
            parts_df,
            lambda batches: _hash_conversations(_iter_rows(batches)),
            SUMMARY_SCHEMA,
        )
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _format_parts(loss_roles: Collection[str], batches: Batches) -> Iterator[tuple]:
    turns = _iter_rows(
        batch.select(["conv_id", "part", "role", "text"]) for batch in batches
    )
    for key, rows in groupby(turns, itemgetter(0, 1)):
        offset, texts, spans = 0, [], []
        for *_, role, content in rows:
            text, start, end = render_turn(Turn(role, content))
            if role in loss_roles:
                spans.append((offset + start, offset + end))
            texts.append(text)
            offset += len(text)
        yield *key, "".join(texts), spans


def _parse_parts(batches: Batches) -> Iterator[tuple]:
    for conv_id, part, formatted, spans in _iter_rows(batches):
        turns = parse(formatted)
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        yield conv_id, part, len(turns), turns_text, loss_text, len(formatted)


def _hash_conversations(parsed_parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(parsed_parts, itemgetter(0)):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        total_chars = 0
        for *_, turn_count, turns_text, loss_text, formatted_chars in parts:
            turns_hash.update(turns_text.encode())
            loss_hash.update(loss_text.encode())
            n_turns += turn_count
            loss_chars += len(loss_text)
            total_chars += formatted_chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars
