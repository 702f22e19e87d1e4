"""A quality classifier that learns from overlapping heuristic labellers.

Each labeller looks at one property of a text and votes good, bad or not at all.
Expectation-maximisation estimates how often each is right, without any known
answer, and turns the votes into a probability. A linear model on hashed
features of the text learns these probabilities and scores every document, also
where the labellers are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellarbook.llm import text_measures as tm
from cellarbook.llm.storage import stored
from cellarbook.llm.words import Words, hash_strings, small_batches, text_index

TRAINING_ROWS = 20000
FEATURE_BITS = 16
LISTED = sorted({w for words in tm.COMMON_WORDS.values() for w in words.split()})

# Property: good up to the first limit, bad from the second one.
LABELLERS = {
    "symbols": (0.005, 0.05),
    "capitals": (0.15, 0.3),
    "uncommon": (0.8, 0.9),
    "repeats": (0.1, 0.3),
    "stutter": (0.05, 0.2),
    "signs": (0.05, 0.15),
}
LEAST_WORDS_FOR_COMMON = 40


def properties(texts: pa.Array) -> dict[str, np.ndarray]:
    """The shares that labellers look at, for each text, and its words."""
    found = tm.measure(texts)
    words, n_words = found["words"], np.maximum(found["n_words"], 1)
    bare = tm.matches(words.dictionary, r"[\p{L}\p{N}]") == 0
    text, codes = text_index(words), words.codes
    same = np.r_[False, (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])] if len(codes) else codes > 0
    common = tm.common_word_counts(words, LISTED).sum(axis=1)
    return {
        "symbols": found["n_symbols"] / np.maximum(found["word_chars"], 1),
        "capitals": found["upper"] / np.maximum(found["upper"] + found["lower"], 1),
        "uncommon": np.where(n_words < LEAST_WORDS_FOR_COMMON, np.nan, 1 - common / n_words),
        "repeats": found["n_repeat_words"] / n_words,
        "stutter": np.bincount(text[same], minlength=len(texts)) / n_words,
        "signs": tm.sum_by_text(words, bare) / n_words,
        "n_words": found["n_words"],
        "words": words,
    }


def votes(shares: dict[str, np.ndarray]) -> np.ndarray:
    """A matrix by text and labeller: 1 good, 2 bad, 0 no vote."""
    columns = [np.where(shares[k] >= bad, 2, np.where(shares[k] <= good, 1, 0)) for k, (good, bad) in LABELLERS.items()]
    return np.column_stack(columns) * (shares["n_words"] > 0)[:, None]


def hashed_features(shares: dict[str, np.ndarray], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hashed feature and value: the shares of word shapes, and the levels of the properties."""
    shapes = words.dictionary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    size = max(1, len(shapes.dictionary))
    key = text_index(words) * size + shapes.indices.to_numpy()[words.codes]
    place, count = np.unique(key, return_counts=True)
    text, shape = np.divmod(place, size)
    value = np.sqrt(count / np.diff(words.starts)[text])
    n, names, levels = len(words.starts) - 1, list(LABELLERS), []
    for name in names:
        level = np.nan_to_num(np.floor(np.sqrt(shares[name]) * 8), nan=-1.0)
        levels.append(hash_strings(pa.array([f"{name} {int(x)}" for x in range(-1, 9)]))[level.astype(int) + 1])
    feature = np.concatenate([hash_strings(shapes.dictionary)[shape], *levels]) >> np.uint64(64 - FEATURE_BITS)
    return (
        np.concatenate([text, np.tile(np.arange(n), len(names))]),
        feature.astype(np.int32),
        np.concatenate([value, np.full(n * len(names), 0.5)]).astype(np.float32),
    )


def described(docs: DataFrame) -> DataFrame:
    """Votes and hashed features of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shares = properties(batch.column("text"))
            text, feature, value = hashed_features(shares, shares["words"])
            order = np.argsort(text, kind="stable")
            offsets = pa.array(np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (feature, value)]
            pattern = pa.array(["".join(map(str, row)) for row in votes(shares).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shares["n_words"], pa.int64()), pattern, *lists],
                ["doc_id", "n_words", "votes", "features", "shares"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, votes string, features array<int>, shares array<float>"
    )


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that texts with each vote pattern are good, and the labellers' accuracies.

    ``patterns`` has a row per distinct pattern and ``counts`` says how many texts
    have it. The accuracy table gives, for good and for bad texts, how often a
    labeller that votes is right. The start is the share of good votes.
    """
    good, bad = patterns == 1, patterns == 2
    likely = (good.sum(1) + 1) / (good.sum(1) + bad.sum(1) * 3 + 1.2)
    for _ in range(rounds):
        weight = np.column_stack([likely, 1 - likely]) * counts[:, None]
        share = (weight.sum(0) + 1) / (weight.sum() + 2)
        right = np.stack([weight[:, 0] @ good, weight[:, 1] @ bad]) + 2
        voted = np.stack([weight[:, 0] @ (good | bad), weight[:, 1] @ (good | bad)]) + 3
        accuracy = right / voted
        logs = np.log(share)[None, :] + np.column_stack([
            good @ np.log(accuracy[0]) + bad @ np.log(1 - accuracy[0]),
            bad @ np.log(accuracy[1]) + good @ np.log(1 - accuracy[1]),
        ])
        likely = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -50, 50)))
    return likely, accuracy


def fit_scorer(rows: np.ndarray, features: np.ndarray, values: np.ndarray, label: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model on probabilities as labels; the last weight is the constant."""
    size = 1 << FEATURE_BITS
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[features] * values, minlength=len(label)) + weights[-1]
        error = (label - 1 / (1 + np.exp(-score))) / len(label)
        gradient = np.append(np.bincount(features, error[rows] * values, minlength=size), error.sum()) - 1e-5 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def classify_quality(docs: DataFrame) -> DataFrame:
    """Score the quality of every text without labelled examples.

    Needs ``doc_id`` and ``text``. Returns ``doc_id``, ``votes`` (a digit per
    labeller), ``weak_label`` (probability of good text given all votes), ``quality``
    (the scorer's probability) and ``kept`` (quality of a half or more). Texts
    without words are not kept. The votes of all texts are counted; the scorer is
    fitted on at most ``TRAINING_ROWS`` of them, picked by a hash. Repeated rows are
    scored alike and an empty table gives no rows.
    """
    texts = stored(described(docs), "described")
    counted = texts.where("n_words > 0").groupBy("votes").count().orderBy("votes").collect()  # at most 3^6 rows
    if not counted:
        return texts.select("doc_id", "votes", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
    patterns = np.array([[int(v) for v in r.votes] for r in counted])
    likely, _ = estimate_labels(patterns, np.array([r["count"] for r in counted]))
    label_of = {r.votes: float(p) for r, p in zip(counted, likely)}

    sample = texts.where("n_words > 0").orderBy(F.xxhash64("doc_id", "features"), "doc_id").limit(TRAINING_ROWS).toArrow()
    lists = [sample.column(c).combine_chunks() for c in ("features", "shares")]
    rows = np.repeat(np.arange(len(sample)), pc.list_value_length(lists[0]).to_numpy())
    label = np.array([label_of[v] for v in sample.column("votes").to_pylist()])
    weights = fit_scorer(rows, *[x.flatten().to_numpy() for x in lists], label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, shares = (batch.column(c) for c in ("features", "shares"))
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(features).to_numpy())
            score = np.bincount(row, weights[features.flatten().to_numpy()] * shares.flatten().to_numpy(), minlength=batch.num_rows)
            quality = 1 / (1 + np.exp(-score - weights[-1]))
            weak = pa.array([label_of.get(v, 0.0) for v in batch.column("votes").to_pylist()], pa.float64())
            kept = (quality >= 0.5) & (batch.column("n_words").to_numpy() > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("votes"), weak, pa.array(quality), pa.array(kept)],
                ["doc_id", "votes", "weak_label", "quality", "kept"],
            )

    return texts.mapInArrow(run, "doc_id long, votes string, weak_label double, quality double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    return classify_quality(spark.read.parquet(f"{folder}/documents.parquet"))
