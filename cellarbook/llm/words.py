"""Arrow and numpy helpers that treat the words of many texts at once.

Words are runs of characters other than the space and U+0009 to U+000D. Every
helper codes the words of a batch by a dictionary, so that costly work is done
once per distinct word and not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 32 << 20


class Words(NamedTuple):
    """Words of several texts: ``codes[starts[i]:starts[i + 1]]`` are those of text i."""

    dictionary: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that none holds much more than ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def coded(split: pa.Array) -> Words:
    """Dictionary-code the non-empty strings of a list array."""
    words = split.flatten()
    lengths = np.zeros(len(split) + 1, dtype=np.int64)
    np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False), out=lengths[1:])
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(full.to_numpy(zero_copy_only=False), out=kept[1:])
    encoded = words.filter(full).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), kept[lengths])


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text (null counts as empty); ``lower`` folds A-Z to a-z first."""
    texts = pc.fill_null(texts, "")
    return coded(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))


def text_index(words: Words) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, alike in every process."""
    if not len(strings):
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def scramble(values: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit values (two multiply-shift steps)."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes of the flat sequence."""
    count = max(0, len(hashes) - width + 1)
    value = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        value = scramble(value + hashes[k : k + count])
    return value
