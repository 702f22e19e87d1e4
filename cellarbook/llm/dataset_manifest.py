"""A hash tree over a dataset, with a proof for every row.

Leaves are row digests in order. Every ``FANOUT`` consecutive nodes have a parent,
until one node is left. Each node is labelled with the interval of leaf ranks that it
covers. A node's parent is the one a level up whose interval contains its own, found
in the bucket of that level that the interval falls into; the siblings are what the
parent's interval holds beside it. So proofs are joins of neighbouring levels, from
the root down, and each level has an eighth of the rows of the one below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cellarbook.llm.storage import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
IS_ROOT = "lo = 0 and hi = leaves - 1"  # a node that covers all leaves of its tree
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn, each with its length, so that no two rows look alike."""
    parts = [
        F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
        for v in values
    ]
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["digest"]), "")


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 (``lo`` and ``hi``) and count them (``leaves``).

    Rows are dealt to tasks by ranges of the order, so one large tree spreads over many.
    """
    keys = ["tree", *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The written table keeps each row's range and its place there.
    placed = placed.withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "ranges")
    of_tree = Window.partitionBy("tree")  # one row per tree and range
    offsets = placed.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    offsets = offsets.select(
        "tree",
        "range",
        (F.sum("n").over(of_tree.orderBy("range")) - F.col("n") - F.col("first")).alias("offset"),
        F.sum("n").over(of_tree).alias("leaves"),
    )
    rank = F.col("place") + F.col("offset")
    placed = placed.join(offsets, ["tree", "range"]).withColumns({"lo": rank, "hi": rank})
    return stored(placed.drop("range", "place", "offset"), "leaves")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, their parents, and so on up to the roots.

    Nodes have ``tree``, ``leaves``, ``lo``, ``hi`` and ``digest``; parents also their
    ``children`` and the ``bucket`` of their level that they lie in.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, width = [leaves], 1
    while width < most:
        width *= FANOUT
        parents = (
            levels[-1]
            .where(f"not ({IS_ROOT})")
            .groupBy("tree", "leaves", F.floor(F.col("lo") / width).alias("bucket"))
            .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
            .withColumn("lo", F.col("children")[0]["lo"])
            .withColumn("hi", F.element_at("children", -1)["hi"])
            .withColumn("digest", F.sha2(_joined(F.col("children")), 256))
        )
        levels.append(stored(parents, "tree-level"))
    return levels


def roots_of(levels: list[DataFrame]) -> DataFrame:
    """The ``digest`` of the root of each ``tree``."""
    return reduce(DataFrame.union, [nodes.where(IS_ROOT).select("tree", "digest") for nodes in levels])


def with_paths(levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """Add ``path`` and ``root`` to the leaves.

    The path holds the siblings of each level from the leaf up, their joined digests to
    the ``left`` and to the ``right``. ``crowns`` has the ``path`` and ``root`` above the
    root of each ``tree``.
    """
    parents = crowns = crowns.select(
        "tree",
        F.lit(-1).cast("long").alias("bucket"),
        F.struct(
            F.lit(0).cast("long").alias("lo"),
            F.lit(2**63 - 1).alias("hi"),
            F.array().cast("array<struct<lo: long, hi: long, digest: string>>").alias("children"),
            "path",
            "root",
        ).alias("parent"),
    )
    for level in range(len(levels) - 1, -1, -1):
        bucket = F.when(F.expr(IS_ROOT), -1).otherwise(F.floor(F.col("lo") / FANOUT ** (level + 1)))
        nodes = levels[level].withColumn("own_bucket", bucket).alias("node")
        same_bucket = (F.col("node.tree") == F.col("up.tree")) & (F.col("node.own_bucket") == F.col("up.bucket"))
        inside = (F.col("node.lo") >= F.col("parent.lo")) & (F.col("node.hi") <= F.col("parent.hi"))
        siblings = F.struct(
            _joined(F.filter("parent.children", lambda x: x["hi"] < F.col("node.lo"))).alias("left"),
            _joined(F.filter("parent.children", lambda x: x["lo"] > F.col("node.hi"))).alias("right"),
        )
        path = F.when(F.col("node.own_bucket") == -1, F.col("parent.path")).otherwise(F.concat(F.array(siblings), F.col("parent.path")))
        placed = nodes.join(parents.alias("up"), same_bucket & inside)
        placed = placed.select("node.*", path.alias("path"), F.col("parent.root").alias("root")).drop("own_bucket")
        if level:
            above = F.struct("lo", "hi", "children", "path", "root").alias("parent")
            parents = crowns.union(placed.select("tree", "bucket", above))
    return placed


def manifest(rows: DataFrame) -> DataFrame:
    """Build the tree of a dataset and give every row its proof.

    ``rows`` has ``doc_id``, ``lang`` and ``digest`` (see :func:`row_digest`); further
    columns are kept, except ``tree``, ``leaves``, ``lo``, ``hi``, ``range``, ``place``,
    ``subroot``, ``root`` and ``path``, which are replaced. The rows of a language form a
    tree in order of ``doc_id``, null first, and rows that share an id in order of their
    digest; its root is the ``subroot``. The subroots, in order of the language's bytes
    and null first, form the tree that ends in ``root``. ``path`` leads from the row to
    there. Repeated rows are leaves of their own, and an empty table stays empty.
    """
    rows = rows.drop("tree", "leaves", "lo", "hi", "range", "place", "subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # never null, and in the same order
    levels = tree_levels(ranked(rows.withColumn("tree", tree), ["doc_id", "digest"]))
    subroots = roots_of(levels).select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    upper = tree_levels(ranked(subroots, ["part"]))
    no_path = F.array().cast("array<struct<left: string, right: string>>").alias("path")
    upper = with_paths(upper, roots_of(upper).select("tree", no_path, F.col("digest").alias("root")))
    upper = stored(upper.select(F.col("part").alias("tree"), "path", F.struct("root", F.col("digest").alias("subroot")).alias("root")), "subroots")
    return with_paths(levels, upper).select(*rows.columns, "root.subroot", "root.root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of ``documents``, and a check of a copy in which some texts lost their capitals.

    A third of the rows, by a checksum of ``doc_id``, come with lower-case letters.
    ``folded_root`` is the root that the copy's row leads to, and ``verified`` tells
    whether it is the manifest's.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    copy = row_digest(*[text if c == "text" else F.col(c) for c in FIELDS])
    digest = row_digest(*[F.col(c) for c in FIELDS]).alias("digest")
    rows = manifest(docs.select("doc_id", "lang", digest, F.when(changed, copy).alias("copy")))
    root = folded(F.coalesce("copy", "digest"), F.col("path"))
    return rows.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
