"""A training curriculum that mixes sources to target weights over time.

Every source has a schedule: its share of the mix as a function of training
time. The integral of the schedule is the source's cumulative demand for words.
Its documents, in seeded random order and repeated as needed, meet that demand
one after another, so inverting the demand gives each document its position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cellarbook.llm.storage import stored, whole_row

MOST_REPEATS = 3
TILT = 0.8
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text; null counts as empty."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, SPACE))).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, and how its share moves over time.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. All
    targets together equal all words. No target exceeds ``MOST_REPEATS`` times
    the source's words; what that cuts off goes to the others by weight. The
    level that results is found in one ordered pass over one row per source.
    ``tilt`` is the relative change of the share from start to end; the shares
    of all sources add up to the whole mix at any time.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", (F.col("place") - 1) % 3 + 1)
        .withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("fits", F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level")))
        .withColumn("level", F.min("fits").over(everything)["level"])
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .withColumn("lean", F.col("place") / F.count("*").over(everything))
    )
    mean = F.sum(F.col("target") * F.col("lean")).over(everything) / F.nullif("total", F.lit(0))
    return sources.select(
        "source", "source_size", "target", "total", (F.lit(TILT) * (F.col("lean") - F.coalesce(mean, F.lit(0)))).alias("tilt")
    )


def curriculum(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes from each document, and when.

    Needs ``doc_id``, ``source`` and ``text``; returns ``doc_id``, ``source``,
    ``text_hash``, ``size`` (words), ``source_size``, ``target`` (words wanted from the source),
    ``taken`` (words taken, repeats counted), ``before`` (words of the source that
    come earlier in its order) and ``positions``: where each pass over the
    document begins in the whole mix, counted in words. The document on the
    border of a source's last pass is taken in part. Sources without words and
    documents without words have a target or ``taken`` of 0 and no positions.
    Repeated rows are documents of their own. Equal seeds give equal results.

    Running sums use ranges of the order key within a source, so a source with
    most of the rows is spread over many tasks.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash")).withColumn(
            "draw", F.xxhash64(F.lit(seed), "doc_id", "size")
        ),
        "sizes",
    )
    bits = max(1, sizes.count().bit_length() // 2)
    ranged = sizes.withColumn("range", F.shiftright("draw", 64 - bits))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("n"))
    ranges = ranges.withColumn("ahead", F.coalesce(F.sum("n").over(across), F.lit(0)))

    placed = ranged.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    placed = placed.join(ranges.alias("r"), F.expr("d.source <=> r.source and d.range = r.range")).select(
        "d.*", (F.col("ahead") + F.col("inside")).alias("before")
    )
    targets = source_targets(sizes)
    joined = placed.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "text_hash", "size", "source_size", "target", "total", "tilt", "before"
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    pass_starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: k * F.col("source_size") + F.col("before")),
        lambda start: (F.col("taken") > 0) & (start < F.round("target")),
    )
    return (
        joined.withColumn("passes", passes.cast("long"))
        .withColumn("taken", taken.cast("long"))
        .withColumn("positions", F.transform(pass_starts, _time_of_demand))
        .select("doc_id", "source", "text_hash", "size", "source_size", "target", "taken", "before", "positions")
    )


def _time_of_demand(words: Column) -> Column:
    """Position at which a source's cumulative demand reaches ``words``.

    A share that moves linearly has the demand ``target * ((1 - tilt) t + tilt t²)``
    at time ``t`` of 0 to 1; this is its inverse, times the length of the mix.
    """
    part, flat = words / F.col("target"), 1 - F.col("tilt")
    time = 2 * part / (flat + F.sqrt(F.greatest(F.lit(0.0), flat * flat + 4 * F.col("tilt") * part)))
    return F.floor(F.least(time, F.lit(1.0)) * F.col("total"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` in training order, repeated as the curriculum wants.

    Documents stay whole: the last pass over the document on a source's border
    counts when at least half of it is wanted. Documents that the mix does not
    reach, and those without words, are left out. Ids may be null or repeated: of
    rows alike in id, source and text, one takes the positions of all.
    """
    key = F.xxhash64("doc_id", "source", "text_hash").alias("key")
    whole = F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    plan = curriculum(docs, seed).where("taken > 0").select(key, whole.alias("positions"))
    plan = plan.groupBy("key").agg(F.flatten(F.collect_list("positions")).alias("positions"))
    rows = docs.select(whole_row(docs), F.xxhash64("doc_id", "source", F.xxhash64("text")).alias("key"))
    placed = rows.join(plan, "key").dropDuplicates(["key"]).select("row", F.explode("positions").alias("position"))
    return placed.orderBy("position").select("row.*")


def with_written_order(docs: DataFrame, name: str) -> DataFrame:
    """Add the place (from 0) that each row had when the table was written to its files.

    Spark reads files in any order; their names and the rows' places in them tell the
    order in which a sorted table was written. Rows that come from no file are numbered
    in their present order, with gaps. A column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    try:
        placed = docs.select(whole_row(docs), "_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id())
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = placed.groupBy("file_name").agg(F.count("*").alias("n"))
    files = files.select("file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(files, "file_name").select("row.*", (F.col("first") + F.col("row_index")).alias(name))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``, in training order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = F.try_element_at("positions", F.lit(1)).alias("position")
    return (
        curriculum(docs)
        .select("doc_id", "size", "source_size", "target", "taken", first, "source", F.size("positions").alias("passes"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )
