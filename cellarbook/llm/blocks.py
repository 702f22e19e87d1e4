"""Texts in files of some megabytes, and questions between these files.

A block is a file of texts. To find what blocks have in common, each sends its
distinct *digits*: numbers made from its texts, dealt to buckets. Every bucket tells
each block, by one bit per digit, whether other blocks have it too. So texts stay
where they are, a digit that a third of all documents share costs one entry per
block, and a block goes on with what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cellarbook.llm.storage import open_store, stored
from cellarbook.llm.words import small_batches

BLOCK_BYTES = 8 << 20
MOST_TASKS = 50_000
ANSWER_TYPE = "array<struct<bucket: int, known: binary>>"


class Digits(NamedTuple):
    """Distinct digits by bucket, the first row that has each, and the digit of each row.

    Digits of one ``kind`` lie in one bucket. With kinds, a block also learns which of its
    digits are not the only one of their kind.
    """

    buckets: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    group: np.ndarray
    kinds: np.ndarray | None = None


def grouped(buckets: np.ndarray, keys: np.ndarray) -> Digits:
    """Group rows with equal bucket and key; groups ascend by bucket, then key."""
    if keys.dtype == np.uint32:
        joined = buckets.astype(np.uint64) << np.uint64(32) | keys
        order = np.argsort(joined)
        joined = joined[order]
        new = np.concatenate(([True], joined[1:] != joined[:-1]))[: len(order)]
    else:
        order = np.lexsort((keys, buckets))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(buckets[order]) != 0)
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    return Digits(buckets[first], keys[first], first, group)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper half of each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def known_digits(answer: dict[int, bytes], buckets: np.ndarray, question: int = 0) -> np.ndarray:
    """The bits of an answer in the order of the digits; question 1 is the one about kinds."""
    names, sizes = (x.tolist() for x in np.unique(buckets, return_counts=True))
    bits = [np.unpackbits(np.frombuffer(answer[b], np.uint8), count=n * (question + 1)) for b, n in zip(names, sizes)]
    parts = [x[n * question :] for x, n in zip(bits, sizes)]
    return np.concatenate([*parts, np.zeros(0, np.uint8)]).astype(bool)


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as Arrow files of about ``BLOCK_BYTES`` of ``text``, each in order of ``doc_id``.

    Returns a row per file: ``block``, ``file``, ``n_bytes`` and an empty ``answer``.
    Files are named anew by each attempt of a task, and only returned ones count.
    """
    store, place = open_store(folder)
    store.create_dir(place)
    schema = to_arrow_schema(docs.schema, prefers_large_types=True)

    def save(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        store, place = open_store(folder)
        block = uuid.uuid4().int >> 65
        table = pa.Table.from_batches(batches).cast(schema).sort_by("doc_id")
        file = f"{place}/{block:016x}.arrow"
        with store.open_output_stream(file) as sink:
            with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
        n_bytes = pc.sum(pc.binary_length(table.column("text"))).as_py() or 0
        return pa.RecordBatch.from_pylist([{"block": block, "file": file, "n_bytes": n_bytes}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in small_batches(batches, limit=BLOCK_BYTES // 4):
            waiting.append(batch)
            size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if size >= BLOCK_BYTES:
                yield save(waiting)
                waiting, size = [], 0
        if waiting:
            yield save(waiting)

    blocks = docs.mapInArrow(run, "block long, file string, n_bytes long")
    return stored(blocks.withColumn("answer", F.array().cast(ANSWER_TYPE)), "blocks")


def read_block(folder: str, file: str) -> pa.Table:
    with open_store(folder)[0].open_input_stream(file) as source:
        return pa.ipc.open_stream(source).read_all().combine_chunks()


def spread(blocks: DataFrame) -> DataFrame:
    """One block per task, up to ``MOST_TASKS``."""
    return blocks.repartition(min(max(1, blocks.count()), MOST_TASKS))


def several(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs more than once."""
    _, group, count = np.unique(values, return_inverse=True, return_counts=True)
    return count[group] > 1


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """For each digit of a bucket, whether another block has it or, with documents, has an earlier one.

    With kinds, a second bit per digit tells whether any block has another digit of its kind.
    A negative bucket returns what blocks sent for themselves.
    """
    if rows["bucket"].iloc[0] < 0:
        return rows[["block", "bucket", "keys"]].set_axis(["block", "bucket", "known"], axis=1)
    short = rows["docs"].isna().all()
    keys = [np.frombuffer(x, np.uint32 if short else np.uint64) for x in rows["keys"]]
    flat, ends = np.concatenate(keys), np.cumsum([len(x) for x in keys])
    _, first, group, count = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
    if short:
        known = count[group] > 1
    else:
        docs = np.concatenate([np.frombuffer(x, np.int64) for x in rows["docs"]])
        least = np.full(len(count), np.iinfo(np.int64).max)
        np.minimum.at(least, group, docs)
        known = least[group] < docs
    parts = np.split(known, ends[:-1])
    if rows["kinds"].notna().all():
        kinds = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["kinds"]])
        mixed = several(kinds[first])[group]
        parts = [np.concatenate(x) for x in zip(parts, np.split(mixed, ends[:-1]))]
    bits = [np.packbits(part).tobytes() for part in parts]
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "known": bits})


def ask(blocks: DataFrame, digits_of: Callable[[dict], tuple[Digits, np.ndarray | None, bytes | None]], buckets: int) -> DataFrame:
    """Let all blocks ask about their digits; returns them with the new ``answer``.

    ``digits_of`` takes a row of ``blocks`` and returns its digits, the first document
    of each digit (if only earlier documents matter) and bytes that the block wants back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                digits, docs, state = digits_of(row)
                cuts = np.flatnonzero(np.diff(digits.buckets, prepend=-1, append=-1)).tolist()
                parts = [slice(*cut) for cut in zip(cuts, cuts[1:])]
                names = [int(digits.buckets[p.start]) for p in parts]
                keys = [digits.keys[p].tobytes() for p in parts]
                first, kinds = ([None if x is None else x[p].tobytes() for p in parts] for x in (docs, digits.kinds))
                if state is not None:
                    names.append(-1 - row["block"] % buckets)
                    keys.append(state)
                    first.append(None)
                    kinds.append(None)
                columns = [pa.array([row["block"]] * len(names), pa.int64()), pa.array(names, pa.int32())]
                columns += [pa.array(x, pa.binary()) for x in (keys, first, kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "keys", "docs", "kinds"])

    digits = spread(blocks).mapInArrow(run, "block long, bucket int, keys binary, docs binary, kinds binary")
    known = digits.groupBy("bucket").applyInPandas(_answers, "block long, bucket int, known binary")
    answers = known.groupBy("block").agg(F.collect_list(F.struct("bucket", "known")).alias("new"))
    joined = blocks.drop("answer").join(answers, "block", "left")
    answer = F.coalesce("new", F.array().cast(ANSWER_TYPE)).alias("answer")
    return stored(joined.select("block", "file", "n_bytes", answer), "block-answers")


def answer_of(row: dict) -> dict[int, bytes]:
    return {x["bucket"]: x["known"] for x in row["answer"]}
