"""Removal of passages that an earlier document already holds.

All suffixes of all texts are ordered by their first ``length`` bytes, and no
deeper. Suffixes that stay together are the repeated windows; every document but
the first of a group loses the window. The order is built by passes over digits,
the most significant first, and only what shares all digits so far goes on:

1. *Anchor.* Of the ``anchor``-byte strings inside a window, the one with the
   smallest hash. Neighbouring windows mostly have the same anchor and form a run,
   which takes part as one. Runs whose anchor no other document has drop out.
2. *Run.* All bytes that a run covers. A run that an earlier document holds whole
   is removed whole. If all runs with its anchor are alike, it is settled: no other
   window can have that anchor. So copies of whole texts end here.
3. *Short window.* 32 bits of each window of the other runs. Windows that no other
   document has drop out.
4. *Window.* All bytes of the windows that are left.

The texts lie in blocks (see :mod:`cellarbook.llm.blocks`), which ask each other in
passes 1 and 3 who else has a digit, in 2 and 4 whether an earlier document has it.
What a block still has to look at travels with its digits and comes back with the
answer, so any task can be rerun. The deciding passes compare 64 bits and the bucket,
which another hash chooses.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarbook.llm.blocks import Digits, answer_of, ask, bucket_of, grouped, known_digits, read_block, several, spread, write_blocks
from cellarbook.llm.words import scramble
from cellarbook.session import new_table_path

SLICE_BYTES = 1 << 17
ANCHOR_SHARE = 0.6  # part of a window that its anchor takes
BUCKET_BYTES = 8 << 20  # text whose digits meet in one bucket
PASSES = 4
PLACE_BITS = np.uint64(21)  # enough for a place in a slice and its overlap


class Windows(NamedTuple):
    """Runs of windows and the parts removed so far (start and end).

    A run has a first window, a number of windows and the place of its anchor, which
    single windows lack.
    """

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    removed: np.ndarray

    def only(self, kept: np.ndarray) -> Windows:
        anchors = self.anchors[kept] if len(self.anchors) else self.anchors
        return Windows(self.starts[kept], self.counts[kept], anchors, self.removed)

    def packed(self) -> bytes:
        """As distances to the neighbour, which are small numbers, byte by byte and compressed."""
        gaps = self.starts - np.concatenate(([0], (self.starts + self.counts)[:-1]))[: len(self.starts)]
        numbers = (gaps, self.counts, self.anchors - self.starts[: len(self.anchors)], *np.diff(self.removed, prepend=0))
        data = pickle.dumps([x.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes() for x in numbers])
        return len(data).to_bytes(8) + pa.compress(data, codec="zstd", asbytes=True)

    @classmethod
    def unpacked(cls, data: bytes) -> Windows:
        parts = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd", asbytes=True))
        numbers = (np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in parts)
        gaps, counts, anchors, *removed = (x.view(np.int32).astype(np.int64) for x in numbers)
        starts = np.cumsum(gaps + counts) - counts
        return cls(starts, counts, anchors + starts[: len(anchors)], np.cumsum(removed, axis=1))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes; powers of an odd base and of its inverse modulo 2^64."""
    base, size = 0x9E3779B97F4A7C15, 1 << int(PLACE_BITS)
    up, down = (np.cumprod(np.full(size, b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    return scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), up, down


class Sums(NamedTuple):
    """Running sums over a slice, which give a hash of any part of it."""

    sums: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, other: bool = False) -> Sums:
        """Sums of one of two independent hashes."""
        values, _, down = _tables()
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((scramble(~values) if other else values)[data] * down[: len(data)], out=sums[1:])
        return cls(sums)

    def hashes(self, starts: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each start on."""
        return scramble((self.sums[width:][starts] - self.sums[:-width][starts]) * _tables()[1][: len(self.sums) - width][starts])


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


class Block:
    """Texts in ascending order of ``doc_id``, with the windows that may be repeated."""

    def __init__(self, texts: pa.LargeStringArray, docs: pa.Array, length: int, buckets: int) -> None:
        self.length, self.anchor, self.buckets = length, max(1, round(length * ANCHOR_SHARE)), buckets
        self.ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: self.ends[-1]]
        self.docs = pc.fill_null(docs, 0).to_numpy()
        self.whole = np.ones(len(self.data), dtype=bool)  # a window that starts here ends in the same text
        for start, end, unnamed in zip(self.ends[:-1].tolist(), self.ends[1:].tolist(), docs.is_null().to_pylist()):
            self.whole[start if unnamed else max(start, end - length + 1) : end] = False

    def doc_of(self, starts: np.ndarray) -> np.ndarray:
        return self.docs[np.searchsorted(self.ends, starts, side="right") - 1]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, anchor's place and anchor's hash of each run."""
        mask, found = (np.uint64(1) << PLACE_BITS) - np.uint64(1), [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
        for begin in range(0, len(self.data) - self.length + 1, SLICE_BYTES):
            part = self.data[begin : begin + SLICE_BYTES + self.length - 1]
            grams = Sums.of(part).hashes(slice(None), self.anchor)
            placed = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
            least = _least_of(placed, self.length - self.anchor + 1)
            starts = np.flatnonzero(self.whole[begin : begin + len(least)])
            places = (least[starts] & mask).astype(np.int64)
            first = np.flatnonzero(np.diff(places, prepend=-1))
            places, counts = places[first], np.diff(first, append=len(starts))
            found.append((starts[first] + begin, counts, places + begin, grams[places]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def hashes(self, starts: np.ndarray, width: int, kinds: tuple[bool, ...] = (False, True)) -> np.ndarray:
        """Independent hashes of the ``width`` bytes from each start on; starts ascend."""
        found = np.zeros((len(kinds), len(starts)), dtype=np.uint64)
        borders = np.searchsorted(starts, np.arange(0, len(self.data) + SLICE_BYTES, SLICE_BYTES)).tolist()
        for number, (first, end) in enumerate(zip(borders, borders[1:])):
            begin = number * SLICE_BYTES
            part = self.data[begin : begin + SLICE_BYTES + self.length - 1]
            if end > first:
                for row, other in enumerate(kinds):
                    found[row, first:end] = Sums.of(part, other).hashes(starts[first:end] - begin, width)
        return found

    def digits(self, number: int, windows: Windows | None) -> tuple[Windows, Digits]:
        """Digits of a pass over what is left; the first pass starts with all windows of the block."""
        if number == 0:
            *runs, keys = self.runs()
            windows = Windows(*runs, np.zeros((2, 0), dtype=np.int64))
            return windows, grouped(bucket_of(keys, self.buckets), keys.astype(np.uint32))
        starts, counts, anchors, removed = windows
        if number == 1:
            (keys,), (end_keys,) = (self.hashes(x, self.length, (True,)) for x in (starts, starts + counts - 1))
            keys = scramble(keys * np.uint64(3) + end_keys + counts.astype(np.uint64))
            kinds = self.hashes(anchors, self.anchor, (False,))[0]
            digits = grouped(bucket_of(kinds, self.buckets), keys)
            return windows, digits._replace(kinds=kinds[digits.first].astype(np.uint32))
        if number == 2:
            starts = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            windows = Windows(starts, np.ones(len(starts), dtype=np.int64), anchors[:0], removed)
        keys, other = self.hashes(starts, self.length)
        return windows, grouped(bucket_of(other, self.buckets), other.astype(np.uint32) if number == 2 else keys)

    def settle(self, number: int, windows: Windows, digits: Digits, answer: dict[int, bytes]) -> Windows:
        """What is left of the windows after the answer to the digits of a pass."""
        known = known_digits(answer, digits.buckets)
        if number % 2 == 0:
            known |= np.bincount(digits.group, minlength=len(known)) > 1
            return windows.only(known[digits.group])
        docs = self.doc_of(windows.starts)
        repeated = known[digits.group] | (docs > docs[digits.first][digits.group])
        starts, counts = (x[repeated] for x in windows[:2])
        parts = np.stack([starts, starts + counts - 1 + self.length])
        left = ~repeated
        if digits.kinds is not None:
            mixed = several(digits.buckets.astype(np.uint64) << np.uint64(32) | digits.kinds)
            left &= (mixed | known_digits(answer, digits.buckets, 1))[digits.group]
        return windows.only(left)._replace(removed=np.concatenate([windows.removed, parts], axis=1))

    def after(self, number: int, answer: dict[int, bytes]) -> Windows:
        """What is left after pass ``number``; its answer brings the windows that went into it."""
        state = next((Windows.unpacked(x) for bucket, x in answer.items() if bucket < 0), None)
        return self.settle(number, *self.digits(number, state), answer)

    def removed(self, windows: Windows) -> np.ndarray:
        """For each byte, whether an earlier document holds a window that covers it."""
        order = np.argsort(windows.removed[0])
        starts, ends = windows.removed[:, order]
        ends = np.maximum.accumulate(ends)
        apart = starts[1:] > ends[:-1]
        change = np.zeros(len(self.data) + 1, dtype=np.int8)
        if len(starts):
            change[starts[np.concatenate(([True], apart))]] = 1
            change[ends[np.concatenate((apart, [True]))]] = -1
        return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def _read(folder: str, file: str, length: int, buckets: int) -> tuple[Block, pa.Array]:
    texts, docs = (read_block(folder, file).column(c).combine_chunks() for c in ("text", "doc_id"))
    return Block(texts, docs, length, buckets), docs


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find and take out what earlier documents hold.

    A byte is removed when a string of ``length`` UTF-8 bytes that covers it also
    starts in a document with a smaller ``doc_id``. Strings are judged on the texts
    as given and never reach over the end of a text.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (array of
    maximal removed parts, ``start`` and ``end`` in bytes) and ``kept``, the remaining
    bytes, which may hold parts of a character. A null text is empty. Rows with a null
    ``doc_id`` are kept whole and remove nothing; rows that share an id do not affect
    each other. A text of any length is read whole. Other columns are ignored, and an
    empty table gives an empty result.
    """
    folder = new_table_path(docs.sparkSession, "text-blocks")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = write_blocks(texts, folder)
    n_bytes = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = math.ceil((n_bytes + 1) / BUCKET_BYTES)

    def digits_of(number: int):
        def digits(row: dict) -> tuple[Digits, np.ndarray | None, bytes | None]:
            block, _ = _read(folder, row["file"], length, buckets)
            before = block.after(number - 1, answer_of(row)) if number else None
            windows, digits = block.digits(number, before)
            docs = block.doc_of(windows.starts[digits.first]) if number % 2 else None
            return digits, docs, before.packed() if number else None

        return digits

    for number in range(PASSES):
        blocks = ask(blocks, digits_of(number), buckets)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, docs = _read(folder, row["file"], length, buckets)
                yield from _results(block, docs, block.removed(block.after(PASSES - 1, answer_of(row))))

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return spread(blocks).mapInArrow(finish, schema)


def _results(block: Block, docs: pa.Array, removed: np.ndarray) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(docs), 1000):
        rows = []
        for i in range(first, min(first + 1000, len(docs))):
            start, end = block.ends[i : i + 2].tolist()
            gone, text = removed[start:end], block.data[start:end]
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            parts = [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])]
            rows.append((docs[i], end - start, parts, text[~gone].tobytes()))
        doc_id, n_bytes, parts, kept = zip(*rows)
        part_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.as_py() for x in doc_id], pa.int64()), pa.array(n_bytes), pa.array(parts, part_type), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 50-byte repeats take from each of the ``documents``, with a checksum of the rest."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
