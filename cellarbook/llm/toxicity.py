"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are its distinct words and their beginnings, so that unseen
forms of a known stem count too. One weight per feature is shared by all
severity grades; the grades differ only in their thresholds. The output is the
expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cellarbook.llm.storage import stored
from cellarbook.llm.words import Words, coded, hash_strings, scramble, small_batches, text_index

TOXIC_SAMPLE = 4000
CLEAN_SAMPLE = 20000
STEMS = (4, 5, 6)
LEAST_TEXTS = 3
GRADE_WORDS = (2, 5)
PENALTY = 1e-3
REJECTED_FROM = 0.5
TEXT_BYTES = 4 << 20  # text taken at a time; a task's memory is some forty times as much


class SeverityModel(NamedTuple):
    """Weights of the features in ``keys`` (ascending) and the grades' thresholds."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, score: np.ndarray) -> np.ndarray:
        """Expected grade of texts with these linear scores."""
        return (1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))).sum(axis=1)


def _letter_words(texts: pa.Array) -> Words:
    return coded(pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+"))


def _word_features(words: Words) -> np.ndarray:
    """Feature hashes of each distinct word: a row of the word and its beginnings."""
    stems = [words.dictionary, *[pc.utf8_slice_codeunits(words.dictionary, 0, n) for n in STEMS]]
    return np.column_stack([scramble(hash_strings(s) + np.uint64(k)) for k, s in enumerate(stems)])


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every distinct word of every text."""
    size = max(1, len(words.dictionary))
    return np.divmod(np.unique(text_index(words) * size + words.codes), size)


def text_features(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """Feature hashes of each text's distinct words, four per word; 0 stands for one not in ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=TEXT_BYTES):
            words = _letter_words(batch.column("text"))
            features = _word_features(words)
            if known is not None:
                features = np.where(np.isin(features, known), features, np.uint64(0))
            text, code = _distinct(words)
            if known is not None:
                used = (features != 0).any(axis=1)[code]
                text, code = text[used], code[used]
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)) * features.shape[1]
            values = pa.array(features[code].ravel().view(np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends.astype(np.int32), values)], ["features"])

    return docs.select("text").mapInArrow(run, "features array<long>")


def _collect(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known features of a bounded sample: one row per word with any, and the word's text."""
    column = text_features(docs, known).toArrow().column("features").combine_chunks()
    width = len(STEMS) + 1
    counts = pc.list_value_length(column).to_numpy(zero_copy_only=False) // width
    features = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, width)
    return features, np.repeat(np.arange(len(counts)), counts)


def _text_counts(features: np.ndarray, text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """In how many texts each of ``keys`` occurs."""
    place = np.searchsorted(keys, features.ravel()).clip(max=max(0, len(keys) - 1))
    found = keys[place] == features.ravel() if len(keys) else np.zeros(features.size, bool)
    pairs = np.unique(np.repeat(text, features.shape[1])[found] * len(keys) + place[found])
    return np.bincount(pairs % max(1, len(keys)), minlength=len(keys))


def _counts_by_task(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """The same, added up in tasks, so that no text's features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in small_batches(batches, limit=TEXT_BYTES):
            words = _letter_words(batch.column("text"))
            text, code = _distinct(words)
            total += _text_counts(_word_features(words)[code], text, keys)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "texts"])

    counted = docs.select("text").mapInArrow(run, "place long, texts long").groupBy("place").agg(F.sum("texts")).toArrow()
    result = np.zeros(len(keys), np.int64)
    result[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return result


def fit_severity(toxic: DataFrame, clean: DataFrame, n_clean: int, n_toxic: int) -> SeverityModel:
    """Fit the model on two bounded samples of texts.

    The labels only tell toxic from clean. A toxic text's grade, 1 to 3, follows
    from its number of telltale words: words with a feature that is at least five
    times as common among toxic texts as it can be among clean ones.
    """
    keys = text_features(toxic).select(F.explode("features").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    keys = keys.where(F.col("n") >= LEAST_TEXTS).select("key").toArrow().column("key").to_numpy()
    keys = np.sort(keys.view(np.uint64))
    in_toxic, in_clean = _counts_by_task(toxic, keys), _counts_by_task(clean, keys)
    telltale = (in_toxic >= LEAST_TEXTS) & (in_toxic / max(1, n_toxic) >= 5 * (in_clean + 1) / max(1, n_clean))
    keys = keys[telltale]
    features, text = _collect(toxic, keys)
    clean_features, clean_text = _collect(clean, keys)

    marked = np.isin(features, keys)
    hits = np.bincount(text[marked.any(axis=1)], minlength=n_toxic)
    grade = np.concatenate([1 + np.searchsorted(GRADE_WORDS, hits), np.zeros(n_clean, np.int64)])
    rows = np.concatenate([
        np.repeat(text, features.shape[1])[marked.ravel()],
        n_toxic + np.repeat(clean_text, features.shape[1])[(known := np.isin(clean_features, keys)).ravel()],
    ])
    columns = np.searchsorted(keys, np.concatenate([features[marked], clean_features[known]]))
    weights, thresholds = fit_ordinal(rows, columns, grade, len(keys), len(GRADE_WORDS) + 2)
    return SeverityModel(keys, weights, thresholds)


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grade: np.ndarray, n_features: int, n_grades: int, steps: int = 1500
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades.

    ``rows`` and ``columns`` are the places of the ones in the feature matrix. The
    chance of a grade up to k is the logistic function of threshold k less the
    score; the gradient steps are Adam's, with a quadratic penalty on the weights.
    """
    weights, thresholds = np.zeros(n_features), np.linspace(1.0, 3.0, n_grades - 1)
    moments = [np.zeros(n_features + n_grades - 1) for _ in range(2)]
    each = np.arange(len(grade))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], minlength=len(grade))
        below = 1 / (1 + np.exp(score[:, None] - thresholds[None, :]))
        bounds = np.column_stack([np.zeros(len(grade)), below, np.ones(len(grade))])
        upper, lower = bounds[each, grade + 1], bounds[each, grade]
        chance = np.maximum(upper - lower, 1e-9)
        by_score = (upper + lower - 1) / len(grade)
        slope = below * (1 - below) / chance[:, None] / len(grade)
        by_threshold = [slope[grade == k, k].sum() - slope[grade == k + 1, k].sum() for k in range(n_grades - 1)]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], minlength=n_features) - PENALTY * weights / max(1, n_features) ** 0.5,
            by_threshold,
        ])
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights + move[:n_features], np.sort(thresholds + move[n_features:])
    return weights, thresholds


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Columns of ``docs`` and ``severity``, the expected grade; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.append(model.weights, 0.0)
        for batch in small_batches(batches, limit=TEXT_BYTES):
            words = _letter_words(batch.column("text"))
            features = _word_features(words)
            place = np.searchsorted(model.keys, features)
            known = np.append(model.keys, np.uint64(0))[place] == features
            of_word = np.where(known, weights[place], 0.0).sum(axis=1)
            used = known.any(axis=1)
            text, code = _distinct(words)
            text, code = text[used[code]], code[used[code]]
            score = np.bincount(text, of_word[code], minlength=batch.num_rows)
            severity = pa.array(model.expected(score), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, severity], [*batch.schema.names, "severity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("severity", DoubleType())]))


def severity_of(docs: DataFrame, labels: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Fit on labelled texts and score every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out) of rows of
    ``texts``, by default ``docs``. Up to ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE``
    clean labelled rows are used, picked by a hash of the id. Adds ``severity``
    (0 to 3) and ``toxic_text``, true from ``REJECTED_FROM``. Without labelled toxic
    rows nothing is toxic. Columns named like these two are replaced.
    """
    texts = docs if texts is None else texts
    samples = {}
    for toxic, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        ids = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        samples[toxic] = stored(texts.select("doc_id", "text").join(ids, "doc_id"), "severity-sample")
    counts = {k: v.count() for k, v in samples.items()}
    if counts[1]:
        model = fit_severity(samples[1], samples[0], counts[0], counts[1])
    else:
        model = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(len(GRADE_WORDS) + 1, 9.0))
    scored = score_severity(docs.drop("severity", "toxic_text"), model)
    return scored.withColumn("toxic_text", F.col("severity") >= REJECTED_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every row of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return severity_of(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", "severity", "toxic_text")


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is not toxic."""
    return severity_of(docs, labels).where("not toxic_text").select(*[F.col(f"`{c}`") for c in docs.columns])
