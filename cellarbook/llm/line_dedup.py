"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per line estimates on how many sites the line occurs.
Sketches merge by aggregation, so a line on a third of all pages costs one small
row per task. Lines whose estimate is near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellarbook.llm.storage import stored, whole_row

MOST_SITES = 5
MARGIN = 0.25
SKETCH_BITS = 10


def line_key(line: Column) -> Column:
    """Hash of a line without outer blanks; null for a line without words."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\f"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """Keys of lines that occur on more than ``most_sites`` different sites.

    ``lines`` has ``line`` (key), ``site`` (hash) and ``doc`` (key of the document);
    the result has ``line`` and ``owner``, the smallest document key with the line.
    """
    spread = lines.groupBy("line").agg(
        F.min("site").alias("low"), F.max("site").alias("high"), F.min("doc").alias("owner")
    ).where("low <> high")
    spread = stored(spread.select("line", "owner"), "spread-lines")  # Spark splits hot lines only beside a written table
    shared = stored(lines.join(spread, "line"), "shared-lines")
    estimates = stored(
        shared.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("owner").alias("owner"))
        .where(F.col("sites") > most_sites * (1 - MARGIN)),
        "line-sites",
    )
    sure = F.col("sites") > (most_sites + 1) * (1 + MARGIN)
    unsure = estimates.where(~sure)
    exact = (
        shared.select("line", "site")
        .join(unsure.select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("exact"))
        .where(F.col("exact") > most_sites)
    )
    return estimates.where(sure).select("line", "owner").unionByName(
        unsure.join(exact, "line").select("line", "owner")
    )


def without_boilerplate(docs: DataFrame, site: str = "source", most_sites: int = MOST_SITES) -> DataFrame:
    """Remove lines that occur on more than ``most_sites`` sites.

    Lines are what line feeds separate; outer blanks do not count and lines
    without words are never removed. One document keeps each line: the
    one with the smallest key, so no line is lost from the corpus. Returns the
    columns of ``docs`` with the shorter ``text``, and ``removed_lines`` (which replaces
    a column of that name). A null
    text stays null; a null site counts as a site of its own. Rows that repeat
    id, site and text are treated alike.
    """
    cleaned = _cleaned(docs, site, most_sites)
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*kept, "removed_lines")


def _cleaned(docs: DataFrame, site: str, most_sites: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its shorter ``text`` and ``removed_lines``."""
    keyed = docs.select(whole_row(docs), F.xxhash64("doc_id", site, "text").alias("doc"))
    line = F.explode(F.array_distinct(F.transform(F.split("row.text", "\n"), line_key))).alias("line")
    lines = keyed.select(F.xxhash64(F.col("row")[site]).alias("site"), "doc", line).where("line is not null")
    lines = stored(lines, "lines")
    widespread = widespread_lines(lines, most_sites)
    drop = lines.join(widespread, "line").where("doc <> owner").groupBy("doc").agg(F.collect_set("line").alias("drop"))
    parts = F.split("row.text", "\n")
    left = F.filter(parts, lambda x: ~F.coalesce(F.array_contains("drop", line_key(x)), F.lit(False)))
    joined = keyed.join(drop, "doc", "left").withColumn("left", F.when(F.col("drop").isNotNull(), left))
    removed = F.when(F.col("left").isNull(), 0).otherwise(F.size(parts) - F.size("left"))
    text = F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n"))
    return joined.select("row", text.alias("text"), removed.cast("int").alias("removed_lines"))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """Columns of ``docs`` with shorter texts and their ``n_chars``.

    A document that consisted of widespread lines alone is left out.
    """
    cleaned = _cleaned(docs, "source", MOST_SITES)
    cleaned = cleaned.where((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(" \t\n\r\x0b\f")) != ""))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without lines that spread over many sources."""
    return without_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
