"""Quality rules that compare documents with their language.

Two histograms describe a document: its characters by kind, and how often it
uses common words of its language. The reference of a language is made of all
its documents, each of which counts alike: the median share of every kind of
character, which junk hardly moves, and the mean share of every common word. The Jensen-Shannon distance between the two
tells how unusual the document is. Short documents have noisy histograms, so the
distance counts only from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellarbook.llm import text_measures as tm
from cellarbook.llm.storage import stored
from cellarbook.llm.words import small_batches

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_BROADCAST = 10_000  # languages whose references are sent to every task
GUARD_WORDS = 40
MOST_CLASS_DISTANCE = 0.22
# The word histogram of a short text is noisy, by about one over the root of its length.
MOST_WORD_DISTANCE = 0.22

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLASSES = [*tm.CHARACTER_CLASSES, "other"]
LISTED = sorted({w for words in tm.COMMON_WORDS.values() for w in words.split()})


def document_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each text, with its ``doc_id`` and ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = tm.measure(batch.column("text"))
            common = tm.common_word_counts(found["words"], LISTED)
            common = np.column_stack([common, found["n_words"] - common.sum(axis=1)])
            histograms = {"classes": np.column_stack([found[c] for c in CLASSES]), "common": common}
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(h.ravel(), pa.int64()), h.shape[1]).cast(pa.list_(pa.int64()))
                for h in histograms.values()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *[pa.array(found[c], pa.int64()) for c in COUNTS], *lists],
                ["doc_id", "lang", *COUNTS, *histograms],
            )

    fields = "".join(f"{c} long, " for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        run, f"doc_id long, lang string, {fields} classes array<long>, common array<long>"
    )


def _distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms."""

    def shares(name: str) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
        return F.transform(name, lambda x: x / total)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(counts), shares(reference), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Needs ``doc_id``, ``text`` and ``lang``. Returns the counts of
    :func:`text_measures.measure`, ``base_failed`` (too few words, or too many of
    them in repeated runs), the two distances and ``kept``. Null texts have no
    words and fail. Documents without a language are compared with each other.
    Below ``GUARD_WORDS`` words the distances are null and decide nothing.
    """
    measured = stored(document_measures(docs), "measures")
    long_enough = measured.where(F.col("n_words") >= GUARD_WORDS)

    usual = long_enough.groupBy("lang").agg(
        F.array(*[F.percentile_approx(F.col("classes")[i] / F.col("word_chars"), 0.5) for i in range(len(CLASSES))]).alias("usual_classes"),
        F.array(*[F.avg(F.col("common")[i] / F.col("n_words")) for i in range(len(LISTED) + 1)]).alias("usual_common"),
    )
    usual = stored(usual.withColumnRenamed("lang", "usual_lang"), "usual")
    if usual.count() <= MOST_BROADCAST:
        usual = F.broadcast(usual)  # else a language would be one task
    guarded = F.col("n_words") >= GUARD_WORDS
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    unusual = (F.col("class_distance") > MOST_CLASS_DISTANCE) | (
        F.col("word_distance") > MOST_WORD_DISTANCE + 1 / F.sqrt("n_words")
    )
    return (
        measured.alias("m")
        .join(usual, F.expr("lang <=> usual_lang"), "left")
        .select("doc_id", *COUNTS, base_failed.alias("base_failed"),
                F.when(guarded, _distance("classes", "usual_classes")).alias("class_distance"),
                F.when(guarded, _distance("common", "usual_common")).alias("word_distance"))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False)))
        .select("doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality decision for every row of ``documents``."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
