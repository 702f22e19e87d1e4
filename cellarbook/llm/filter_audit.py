"""How text filters interact, in every order they could be applied.

Each document gets a mask with a bit per filter that it fails. Four filters look at
the text alone; the fifth removes copies of earlier documents. Copies are found
behind a counting Bloom filter: every text adds one to a few cells, the blocks'
cells are merged, and a text with a cell of its own is certainly unique. Only texts
that may be repeated are shuffled, and the smallest id of each full text decides.
All orders are then worked out from the number of documents per mask.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarbook.llm.blocks import Digits, answer_of, ask, bucket_of, grouped, known_digits, read_block, spread, write_blocks
from cellarbook.llm.storage import stored
from cellarbook.llm.words import hash_strings, scramble, text_index, words_of
from cellarbook.session import new_table_path

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
CELLS = 3  # counted cells of each text
CELLS_PER_TEXT = 16
BUCKET_TEXTS = 1 << 18
SYMBOLS = b"#$%&*|"


def _count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """Number of the given ASCII characters in each text."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    places = np.flatnonzero(np.isin(np.arange(256), list(wanted))[data])
    return np.diff(np.searchsorted(places, ends))


def failures(texts: pa.LargeStringArray) -> np.ndarray:
    """Mask of the filters that look at one text: short, repetitive, capitals, symbols."""
    words = words_of(texts)
    n_words = np.diff(words.starts)
    pairs = np.unique(text_index(words) * max(1, len(words.dictionary)) + words.codes)
    distinct = np.bincount(pairs // max(1, len(words.dictionary)), minlength=len(texts))
    capitals = _count_bytes(texts, bytes(range(ord("A"), ord("Z") + 1)))
    fails = [
        n_words < 100,
        100 * distinct < 80 * n_words,
        100 * capitals > 10 * pc.utf8_length(texts).to_numpy(),
        _count_bytes(texts, SYMBOLS) > 0,
    ]
    return sum(fail.astype(np.int32) << place for place, fail in enumerate(fails))


def _cells(texts: pa.Array, buckets: int) -> tuple[np.ndarray, Digits]:
    """Cells of each text, and the distinct ones; a bucket holds ``CELLS_PER_TEXT`` cells per text."""
    hashes = hash_strings(texts)
    some = [scramble(hashes + np.uint64(i)) for i in range(CELLS)]
    all_cells = np.stack(some, axis=1).ravel() if len(texts) else np.zeros(0, np.uint64)
    inside = (all_cells & np.uint64(0xFFFFFFFF)) % np.uint64(BUCKET_TEXTS * CELLS_PER_TEXT)
    digits = grouped(bucket_of(all_cells, buckets), inside.astype(np.uint32))
    return digits.group.reshape(-1, CELLS), digits


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang`` and ``mask``, bit i standing for filter i of ``FILTERS``.

    A null text is empty. A copy is a text equal to that of a smaller ``doc_id``; rows
    with a null id are no copies and have none, and rows that share an id are no copies
    of each other. Texts are read whole, whatever their length. Other columns are
    ignored, and an empty table gives an empty result.
    """
    folder = new_table_path(docs.sparkSession, "text-blocks")
    blocks = write_blocks(docs.select(F.col("doc_id").cast("long"), "lang", F.coalesce("text", F.lit("")).alias("text")), folder)
    buckets = math.ceil((docs.count() + 1) / BUCKET_TEXTS)

    def count(row: dict) -> tuple[Digits, None, None]:
        return _cells(read_block(folder, row["file"]).column("text").combine_chunks(), buckets)[1], None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = read_block(folder, row["file"])
                texts = table.column("text").combine_chunks()
                cells, digits = _cells(texts, buckets)
                shared = known_digits(answer_of(row), digits.buckets)
                shared |= np.bincount(digits.group, minlength=len(shared)) > 1
                repeated = pa.array(shared[cells].all(axis=1))
                columns = [table.column("doc_id"), table.column("lang"), pa.chunked_array([failures(texts)])]
                columns.append(pa.chunked_array([pc.if_else(repeated, texts, None)]))
                result = pa.table(columns, ["doc_id", "lang", "mask", "repeated"])
                yield from result.cast(schema).to_batches(max_chunksize=1000)

    schema = pa.schema({"doc_id": pa.int64(), "lang": pa.string(), "mask": pa.int32(), "repeated": pa.string()})
    found = spread(ask(blocks, count, buckets)).mapInArrow(run, "doc_id long, lang string, mask int, repeated string")
    found = stored(found.withColumn("text_hash", F.xxhash64("repeated")), "filter-masks")
    firsts = found.where("repeated is not null").groupBy("repeated", "text_hash").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.where("doc_id is not null").select("doc_id", "text_hash", F.lit(True).alias("first"))
    masks = found.select("doc_id", "lang", "mask", "text_hash", F.col("repeated").isNotNull().alias("repeated"))
    is_copy = F.col("repeated") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    mask = F.col("mask") + F.when(is_copy, 1 << COPY).otherwise(0)
    return masks.join(firsts, ["doc_id", "text_hash"], "left").select("doc_id", "lang", mask.alias("mask"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by language.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1: yes); repeated ids count
    once, as 1 if any row says so. Returns per ``part`` (language, null as empty text),
    ``filter_order`` and ``step``: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing this filter
    only), ``good_lost`` and ``toxic_lost`` (removed here, with that label) and
    ``shapley``, what the filter removes in all orders together.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = failed_filters(docs).join(marks, "doc_id", "left")
    counts = rows.groupBy(F.coalesce("lang", F.lit("")).alias("part"), "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # What a filter does depends on the set of earlier filters only, not on their order.
    steps = F.explode(
        F.array(
            *[
                F.struct(F.lit(1 << own).alias("own"), F.lit(before).alias("before"))
                for own in range(len(FILTERS))
                for before in range(1 << len(FILTERS))
                if not before >> own & 1
            ]
        )
    )
    fails, earlier = F.expr("mask & own != 0"), F.expr("mask & before != 0")
    orders = math.factorial(len(FILTERS))

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    effects = (
        counts.select("*", steps.alias("step"))
        .select("part", "mask", "n", "good", "toxic", "step.*")
        .groupBy("part", "own", "before")
        .agg(
            total(~fails & ~earlier).alias("kept"),
            total(fails & ~earlier).alias("removed"),
            total(fails & earlier).alias("redundant"),
            total(F.expr("mask = own")).alias("unique_fails"),
            total(fails & ~earlier, "good").alias("good_lost"),
            total(fails & ~earlier, "toxic").alias("toxic_lost"),
            # Each of the filters that a document fails comes first in an equal share of all orders.
            F.sum(F.when(fails, F.expr(f"n * ({orders} div bit_count(mask))")).otherwise(0)).alias("shapley"),
        )
    )
    places = [
        ("".join(order), step + 1, 1 << FILTERS.index(own), sum(1 << FILTERS.index(f) for f in order[:step]))
        for order in permutations(FILTERS)
        for step, own in enumerate(order)
    ]
    all_orders = docs.sparkSession.createDataFrame(places, "filter_order string, step int, own int, before int")
    return effects.join(F.broadcast(all_orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of the five filters over the ``documents`` table, with its ``labels``."""
    return filter_interactions(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
