"""Word shingle sets represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from samplelink.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A-Z are lowercased before hashing. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts)
    vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[words.ids]
    # Zero-pad each text to keep shingles from spanning texts and to complete a short text's shingle.
    padded = np.insert(hashes, np.repeat(words.borders[1:], width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles ^= padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    word_counts = np.diff(words.borders)
    starts = words.borders[:-1] + (width - 1) * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def build_overlap_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, such that the popcount of ``a & b`` is the intersection size."""
    _, columns, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    is_shared = (set_counts > 1)[columns]
    rows = rows[is_shared]
    columns = (np.cumsum(set_counts > 1) - 1)[columns[is_shared]]
    bitmaps = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, columns >> 6), np.uint64(1) << (columns & 63).view(np.uint64)
    )
    return bitmaps
