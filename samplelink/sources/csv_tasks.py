"""Executor-side tasks that summarize the splits of a large CSV file, then parse them into fields.

This module imports nothing else from the package, so it can be pickled by value with the task. A
split arrives as consecutive rows whose ``text`` holds complete lines, without the final line feed.
A null text means that the file has changed since it was listed.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PARSE_TYPE = pa.struct(
    {
        "ends_quoted": pa.bool_(),
        "n_records": pa.int64(),
        "head": pa.binary(),
        "tail": pa.binary(),
        "has_long_edge": pa.bool_(),
    }
)
SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "split": pa.int64(),
        "file_bytes": pa.int64(),
        "line_bytes": pa.int64(),
        "is_utf8": pa.bool_(),
        "if_plain": SPLIT_PARSE_TYPE,
        "if_quoted": SPLIT_PARSE_TYPE,
    }
)
FIELDS_TYPE = pa.list_(pa.string())
RECORD_SCHEMA = pa.schema(
    {"file": pa.int64(), "source_row": pa.int64(), "fields": FIELDS_TYPE}
)

# Only a leading quote opens a field. After the closing quote, unquoted text runs up to a comma.
_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^,"][^,]*)?'
_OPENS_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"{_QUOTED_PATTERN}'
)
_STAYS_QUOTED_PATTERN = (
    rf'{_QUOTED_PATTERN}(?:"{_UNQUOTED_PATTERN},{_OPENS_QUOTE_PATTERN})?'
)

# These expect a comma after every field. A well-formed record has no quotes in unquoted text.
_WELL_FORMED_PATTERN = rf'\A(?:(?:"{_QUOTED_PATTERN}")?[^,"]*,)*\z'
_FIELD_PATTERN = re.compile(rb'(?:"((?:[^"]++|"")*+)")?([^,]*+),')

Batches = Iterator[pa.RecordBatch]


class LineBatch:
    """A batch of lines, with each line's effect on the parser's quote state."""

    def __init__(self, texts: pa.Array):
        has_newlines = len(_indices_containing(texts, "\n")) > 0
        self.texts = pc.split_pattern(texts, "\n").flatten() if has_newlines else texts
        self.if_plain, self.if_quoted = np.repeat(
            [[False], [True]], len(self.texts), axis=1
        )
        quoted_indices = _indices_containing(self.texts, '"')
        for ends_quoted, pattern in [
            (self.if_plain, _OPENS_QUOTE_PATTERN),
            (self.if_quoted, _STAYS_QUOTED_PATTERN),
        ]:
            ends_quoted[quoted_indices] = _matches(
                self.texts.take(quoted_indices), rf"\A{pattern}\z"
            )

    def end_quoted(self, starts_quoted: bool) -> np.ndarray:
        """Return whether each line ends inside quotes. A line keeps, toggles or resets the state."""
        toggle_parity = np.logical_xor.accumulate(self.if_plain & ~self.if_quoted)
        is_reset = np.r_[True, self.if_plain == self.if_quoted]
        reset_states = np.r_[starts_quoted, self.if_plain ^ toggle_parity][is_reset]
        return reset_states[np.cumsum(is_reset)[1:] - 1] ^ toggle_parity


class SplitParser:
    """Incremental parser for one split, given an assumed initial quote state.

    A split has two edges: the ``head``, the first full or partial record that ends in it, and the
    tail, its unterminated last record. An edge larger than ``max_edge_bytes`` is discarded.
    """

    def __init__(self, starts_quoted: bool, max_edge_bytes: float = inf):
        self.is_quoted = starts_quoted
        self.max_edge_bytes = max_edge_bytes
        self.n_records = 0
        self.head = None
        self.waiting, self.waiting_bytes = [], 0

    def feed(self, lines: LineBatch) -> pa.Array:
        """Consume the next ``lines`` and return the records they complete, excluding the head."""
        ends_quoted = lines.end_quoted(self.is_quoted)
        self.is_quoted = bool(ends_quoted[-1])
        record_ends = np.flatnonzero(~ends_quoted) + 1
        if not len(record_ends):
            self._hold(lines.texts)
            return lines.texts[:0]
        offsets = np.r_[0, record_ends + sum(map(len, self.waiting))]
        record_lines = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([*self.waiting, lines.texts])
        )
        records = _strip_carriage_return(pc.binary_join(record_lines, b"\n"))
        records = records.filter(pc.not_equal(records, b""))
        has_head = len(records) > 0 and self.n_records == 0
        if (
            has_head
            and max(self.waiting_bytes, len(records[0].as_py())) <= self.max_edge_bytes
        ):
            self.head = records[0].as_py()
        self.n_records += len(records)
        self.waiting, self.waiting_bytes = [], 0
        self._hold(lines.texts[record_ends[-1] :])
        return records[1:] if has_head else records

    def _hold(self, texts: pa.Array) -> None:
        self.waiting_bytes += _count_line_bytes(texts)
        if self.waiting_bytes <= self.max_edge_bytes:
            self.waiting.append(texts)

    def summary(self) -> dict:
        tail = b"\n".join(line for texts in self.waiting for line in texts.to_pylist())
        is_head_missing = self.n_records > 0 and self.head is None
        return {
            "ends_quoted": self.is_quoted,
            "n_records": self.n_records,
            "head": self.head,
            "tail": tail if self.is_quoted else None,
            "has_long_edge": is_head_missing
            or self.waiting_bytes > self.max_edge_bytes,
        }


def survey(max_edge_bytes: float, batches: Batches) -> Batches:
    """Yield a ``SPLIT_SUMMARY_SCHEMA`` row per split, covering both initial quote states.

    ``is_utf8`` is null if the file has changed.
    """
    for split, chunks in _iter_splits(batches):
        plain_parser = SplitParser(False, max_edge_bytes)
        quoted_parser = SplitParser(True, max_edge_bytes)
        split |= {"line_bytes": 0, "is_utf8": True}
        for chunk in chunks:
            if chunk.null_count:
                split["is_utf8"] = None
                break
            plain_parser.feed(lines := LineBatch(chunk))
            quoted_parser.feed(lines)
            split["line_bytes"] += _count_line_bytes(lines.texts)
            split["is_utf8"] &= _is_utf8(lines.texts)
        split |= {
            "if_plain": plain_parser.summary(),
            "if_quoted": quoted_parser.summary(),
        }
        yield pa.RecordBatch.from_pylist([split], SPLIT_SUMMARY_SCHEMA)


def cut(batches: Batches) -> Batches:
    """Parse the records between each split's head and tail into ``RECORD_SCHEMA`` rows.

    Each split must carry its initial quote state and the number of rows before it.
    """
    for split, chunks in _iter_splits(batches):
        parser = SplitParser(split["starts_quoted"])
        for chunk in chunks:
            if chunk.null_count:
                raise OSError(
                    "a CSV file changed while it was being read; run the job again"
                )
            if len(records := parser.feed(LineBatch(chunk))):
                last_row = split["rows_before"] + parser.n_records
                row_numbers = np.arange(last_row - len(records), last_row) + 1
                columns = [
                    np.full_like(row_numbers, split["file"]),
                    row_numbers,
                    parse_fields(records),
                ]
                yield pa.record_batch(columns, RECORD_SCHEMA)


def parse_fields(records: pa.Array) -> pa.Array:
    """Parse records with no unclosed quotes into a ``FIELDS_TYPE`` array, in one vectorized pass.

    In well-formed records, a comma is a delimiter if and only if an even number of quotes precede
    it, and a quote is literal only if it immediately follows a closing quote.
    """
    terminated = pc.binary_join_element_wise(_strip_carriage_return(records), b"", b",")
    data, record_offsets = _raw_bytes(_requote_malformed(terminated))
    is_quote = data == ord('"')
    in_quotes = np.logical_xor.accumulate(is_quote)
    is_delimiter = (data == ord(",")) & ~in_quotes
    is_markup = is_delimiter | is_quote & ~(in_quotes & np.roll(is_quote, 1))
    markup_indices = np.flatnonzero(is_markup)
    n_markup_before = np.flatnonzero(is_delimiter[markup_indices])
    field_ends = markup_indices[n_markup_before]
    field_offsets = np.r_[0, field_ends - n_markup_before].astype(np.int32)
    fields = pa.StringArray.from_buffers(
        len(field_ends), *map(pa.py_buffer, (field_offsets, data[~is_markup]))
    )
    return pa.ListArray.from_arrays(np.searchsorted(field_ends, record_offsets), fields)


def _requote_malformed(records: pa.Array) -> pa.Array:
    """Quote every field of the records that contain a stray quote, such as ``5" tail``."""

    def quote_field(field: re.Match) -> bytes:
        return b'"' + (field[1] or b"") + field[2].replace(b'"', b'""') + b'",'

    quoted_indices = _indices_containing(records, '"')
    is_malformed = np.zeros(len(records), bool)
    is_malformed[quoted_indices] = ~_matches(
        records.take(quoted_indices), _WELL_FORMED_PATTERN
    )
    rewritten = [
        _FIELD_PATTERN.sub(quote_field, record)
        for record in records.filter(is_malformed).to_pylist()
    ]
    return (
        pc.replace_with_mask(records, is_malformed, pa.array(rewritten))
        if rewritten
        else records
    )


def cut_values(split_bytes: int, files: Batches) -> Batches:
    """Divide each file's ``content`` into splits ending at the first newline past ``split_bytes``."""
    for batch in files:
        for file, value in zip(batch["file"].to_pylist(), batch["content"]):
            content = value.as_py()
            start = len(content[:3]) - len(content[:3].removeprefix("\ufeff".encode()))
            while start < len(content):
                end = content.find(b"\n", min(start + split_bytes, len(content) - 1))
                end = len(content) if end < 0 else end
                split = {"file": file, "split": start, "file_bytes": len(content)}
                yield pa.RecordBatch.from_pylist([split | {"text": content[start:end]}])
                start = end + 1


def _iter_splits(batches: Batches) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each split's metadata columns and a lazy iterator over its text chunks."""

    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["split"]])
            bounds = (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()
            yield from (
                batch[start:end]
                for start, end in zip([0, *bounds], [*bounds, len(batch)])
            )

    for split, group in groupby(
        slice_by_split(), lambda rows: rows[:1].drop_columns("text").to_pylist()[0]
    ):
        yield dict(split), (rows["text"].cast(pa.binary()) for rows in group)


def _raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each value."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _indices_containing(texts: pa.Array, character: str) -> np.ndarray:
    """Return the indices of the texts that contain ``character``. Much faster than a regex."""
    data, offsets = _raw_bytes(texts)
    cumulative_counts = np.searchsorted(np.flatnonzero(data == ord(character)), offsets)
    return np.flatnonzero(np.diff(cumulative_counts))


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _strip_carriage_return(texts: pa.Array) -> pa.Array:
    ends_with_cr = pc.ends_with(texts, "\r")
    if not ends_with_cr.true_count:
        return texts
    return pc.if_else(ends_with_cr, pc.binary_slice(texts, 0, -1), texts)


def _count_line_bytes(texts: pa.Array) -> int:
    return pc.sum(pc.binary_length(texts), min_count=0).as_py() + len(texts)


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
