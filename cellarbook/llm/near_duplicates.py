"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles of every document; the smallest values
are its sketch. The work runs in five steps:

1. Documents with the same set of shingles are one node from here on.
2. Inverted lists of the retained values bring together nodes that overlap.
3. The union of two sketches estimates their similarity. Pairs far below the
   threshold go (five standard deviations, so that no true link is lost).
4. What remains joined forms candidate classes. Each class meets in blocks with
   its full shingle sets, and exact Jaccard similarity decides.
5. Connected components of the confirmed links give the groups.

A long inverted list comes from a passage that many documents share, or from a
large group of copies. Two similar documents also share values of short lists
unless nearly all they have in common is widespread. So only documents made up
mostly of widespread values stay in long lists, and these lists are compared in
blocks that report a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellarbook.llm.components import connected_components
from cellarbook.llm.storage import stored, whole_row
from cellarbook.llm.words import hash_strings, scramble, small_batches, window_hashes, words_of

KEPT_VALUES = 32
POSTED_VALUES = 16
DENSE_VALUES = 10
SHORT_LIST = 64
BLOCK_ROWS = 256
LIST_BLOCK_ROWS = 1024
CERTAINTY = 5.0


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of each text.

    A text with fewer than ``width`` words has its whole sequence as the only
    shingle; a text without words has none.
    """
    words = words_of(texts, lower=True)
    hashes = hash_strings(words.dictionary)[words.codes]
    windows = window_hashes(hashes, width) >> np.uint64(1)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(windows[start : end - width + 1]))
        else:
            sets.append(window_hashes(hashes[start:end], end - start) >> np.uint64(1) if end > start else windows[:0])
    return [x.view(np.int64) for x in sets]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int64)]))


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and the smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"), width)
            prints = [int(scramble(x.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(prints, pa.int64()),
                    _lists([x[:KEPT_VALUES] for x in sets]),
                ],
                ["doc_id", "row_key", "n_shingles", "set_hash", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", _row_key()).mapInArrow(
        run, "doc_id long, row_key long, n_shingles long, set_hash long, sketch array<long>"
    )


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(node, part, parts, values)`` with the whole shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = _lists(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("class"), batch.column("blocks"), values],
                ["node", "class", "blocks", "values"],
            )

    return docs.mapInArrow(run, "node long, class long, blocks int, values array<long>")


def _spanning(nodes: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Edges that join the same nodes as the boolean matrix ``linked``, one per node at most."""
    label = np.arange(len(nodes), dtype=np.int32)
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label, np.int32(len(nodes))).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    own = label != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[own], "b": nodes[label[own]]})


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sorted sets, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, count = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    place = np.cumsum(count > 1) - 1
    owner, code = owner[shared], place[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        start, end = np.searchsorted(code, [first, first + columns])
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[owner[start:end], code[start:end] - first] = 1
        total += has @ has.T
    return total.astype(np.int32)  # exact: counts stay far below 2^24


def _least_common(size, percent: int):
    """Fewest common values among ``size`` of a union sketch that a true link can show."""
    share = percent / 100
    return share * size - CERTAINTY * math.sqrt(share * (1 - share)) * size**0.5


def _estimate_links(percent: int):
    """Links between the rows of two blocks of a long list, by union sketches."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [np.asarray(x) for x in rows["sketch"]]
        common = common_counts(sets)
        whole = np.array([len(x) < KEPT_VALUES for x in sets])
        last = np.where(whole, np.iinfo(np.int64).max, [x[-1] for x in sets])
        below = np.array([np.searchsorted(x, last, side="right") for x in sets], dtype=np.int32)
        union = below + below.T - common
        return _spanning(rows["node"].to_numpy(), common >= _least_common(union, percent))

    return run


def _exact_links(percent: int):
    """Confirmed links inside each class, on full sets."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})]
        for _, group in rows.groupby("class", sort=False):
            sets = [np.asarray(x) for x in group["values"]]
            common, size = common_counts(sets), np.array([len(x) for x in sets])
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            found.append(_spanning(group["node"].to_numpy(), linked))
        return pd.concat(found)

    return run


def _block_pairs(rows: DataFrame, blocks) -> DataFrame:
    """Deal rows of a group into ``blocks`` blocks, and repeat them for each pair of blocks."""
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), (blocks - 1).cast("int")),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
    )
    return rows.withColumn("own", own).withColumn("pair", F.explode(pairs))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are alike.

    Two documents are linked when ``100 * common >= percent * union`` on their
    sets of distinct ``width``-word shingles, letters A-Z folded. A shorter text
    has its whole word sequence as one shingle.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable over links), ``kept`` (the
    document is that one) and ``row_key``, a hash of id and text. Null and word-free texts have no
    shingles and are linked with nothing. Rows that repeat a ``doc_id`` count as
    one document. A null ``doc_id`` takes part through equal sets only and is
    kept when no document has that set. Other columns of ``docs`` are ignored.
    """
    all_sketches = stored(sketches(docs, width), "sketches")
    key = ["set_hash", "n_shingles"]
    nodes = all_sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node")).where("node is not null")
    nodes = stored(nodes, "nodes")
    held = all_sketches.withColumnRenamed("doc_id", "node").join(nodes, ["node", *key]).dropDuplicates(["node", "set_hash"])
    held = stored(held.select("node", "n_shingles", "sketch"), "node-sketches")

    classes = stored(connected_components(_candidates(held, percent)), "classes")
    links = _confirmed(docs, classes, width, percent)
    groups = connected_components(links)
    return (
        all_sketches.join(nodes, key, "left")
        .join(groups, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node", "doc_id").alias("component_id"),
            "row_key",
        )
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "row_key")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, and all others; repeated rows once."""
    dropped = near_duplicates(docs).where("not kept").select("row_key").distinct()
    rows = docs.select(whole_row(docs), _row_key())
    return rows.join(dropped.hint("merge"), "row_key", "left_anti").dropDuplicates(["row_key"]).select("row.*")


def _candidates(held: DataFrame, percent: int) -> DataFrame:
    """Edges that keep together every two nodes whose sketches may belong to a link."""
    posted = held.select("node", "n_shingles", F.posexplode(F.slice("sketch", 1, POSTED_VALUES)).alias("place", "value"))
    lengths = posted.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    lists = stored(posted.join(lengths, "value"), "lists")

    short = lists.where(F.col("length") <= SHORT_LIST).select("value", "node", "n_shingles")
    pairs = (
        short.alias("x")
        .join(short.alias("y"), "value")
        .where("x.node < y.node")
        .where(F.expr(f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    sketch = held.select("node", "sketch")
    pairs = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    last = [F.when(F.size(s) == KEPT_VALUES, F.element_at(s, -1)).otherwise(2**63 - 1) for s in ("sketch_a", "sketch_b")]
    pairs = pairs.withColumn("last", F.least(*last)).select(
        "a",
        "b",
        F.size(F.array_intersect("sketch_a", "sketch_b")).alias("common"),
        F.size(F.filter(F.array_union("sketch_a", "sketch_b"), lambda v: v <= F.col("last"))).alias("union"),
    )
    near = pairs.where(F.col("common") >= _least_common(F.col("union"), percent)).select("a", "b")

    # At most so many of 16 retained values are not common to a linked pair.
    own = next(n for n in range(POSTED_VALUES) if _tail(n, 1 - percent / 100) < 1e-6)
    is_long = F.col("length") > SHORT_LIST
    widespread = lists.where(is_long).groupBy("node").agg(F.count("*").alias("widespread"))
    widespread = widespread.join(held, "node").where(
        f"{POSTED_VALUES} * (least({POSTED_VALUES}, size(sketch)) - widespread) <= {own} * least({POSTED_VALUES}, size(sketch))"
    )
    # Two linked sketches have one of their smallest values in common for certain.
    dense = lists.where(is_long & (F.col("place") < DENSE_VALUES)).select("value", "node").join(widespread.select("node", "sketch"), "node")
    members = dense.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / LIST_BLOCK_ROWS)
    far = (
        _block_pairs(dense.join(members, "value"), blocks)
        .select("value", "pair", "node", "sketch")
        .groupBy("value", "pair")
        .applyInPandas(_estimate_links(percent), "a long, b long")
    )
    return near.unionByName(far)


def _tail(limit: int, share: float) -> float:
    """Chance that more than ``limit`` of the posted values fall outside the common part."""
    n = POSTED_VALUES
    return sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(limit + 1, n + 1))


def _confirmed(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges that join the same nodes as all exact links inside candidate classes."""
    sizes = classes.groupBy("component").agg(F.count("*").alias("members"))
    members = classes.join(sizes, "component").select(
        "node", F.col("component").alias("class"), F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    texts = texts.join(members.hint("merge"), "node")  # the classes grow with the corpus: no broadcast
    sets = _full_sets(texts, width).where(F.size("values") > 0)
    bundles = max(1, math.ceil(classes.count() / BLOCK_ROWS))
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("class"), F.lit(bundles))).otherwise(F.col("class"))
    return (
        _block_pairs(sets, F.col("blocks"))
        .select("node", "class", "blocks", "pair", "values", bundle.alias("bundle"))
        .groupBy("bundle", "blocks", "pair")
        .applyInPandas(_exact_links(percent), "a long, b long")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on 3-word shingles, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
