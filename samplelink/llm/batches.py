"""Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary ``values``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split non-null strings or binaries into slices of whole values, of about ``slice_bytes``."""
    offsets = to_bytes_and_offsets(values)[1]
    starts = np.unique(offsets[:-1] // slice_bytes, return_index=True)[1].tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def split_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``slice_bytes`` of the non-null ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], slice_bytes):
            yield batch[row_slice]


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split or concatenate batches so that each holds about ``target_bytes`` of ``column``."""
    pending, pending_bytes = [], 0
    for batch in split_batches(batches, column, max(target_bytes // 4, 1)):
        pending.append(batch)
        pending_bytes += batch[column].nbytes
        if pending_bytes >= target_bytes:
            combined = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def group_batches_by_key(batches: Batches, key: str) -> Batches:
    """Yield one batch per run of consecutive rows with the same non-null, numeric ``key``."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(keys)]):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group ``rows`` into record batches of roughly ``SLICE_BYTES``."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 64 for value in row
        )
        if pending_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*pending)), schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema)


def replace_ascii_chars(
    texts: pa.Array, characters: bytes, replacement: bytes
) -> pa.Array:
    """Replace each of the ASCII ``characters`` in non-null ``texts`` with byte ``replacement``."""
    data, offsets = to_bytes_and_offsets(texts)
    replaced = data.tobytes().translate(
        bytes.maketrans(characters, replacement * len(characters))
    )
    return to_binary_array(np.frombuffer(replaced, np.uint8), offsets).view(pa.string())


class TokenizedTexts(NamedTuple):
    """The concatenated words of several texts, encoded as indices into ``vocabulary``."""

    ids: np.ndarray
    borders: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Lowercase A-Z, then split on ASCII whitespace and on the ASCII ``separators``."""
    data, byte_offsets = to_bytes_and_offsets(texts)
    separator_table = bytes.maketrans(separators, b" " * len(separators))
    normalized = data.tobytes().translate(
        bytes(range(256)).lower().translate(separator_table)
    )
    tokens = pc.ascii_split_whitespace(
        to_binary_array(np.frombuffer(normalized, np.uint8), byte_offsets).view(
            pa.string()
        )
    )
    encoded = tokens.flatten().dictionary_encode()
    empty_indices = np.flatnonzero(pc.binary_length(tokens.flatten()).to_numpy() == 0)
    token_offsets = tokens.offsets.to_numpy()
    return TokenizedTexts(
        np.delete(encoded.indices.to_numpy(), empty_indices),
        token_offsets - np.searchsorted(empty_indices, token_offsets),
        encoded.dictionary,
    )
