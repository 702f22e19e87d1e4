"""The classifier against the known quality of labelled sample documents."""

from __future__ import annotations

import numpy as np

from cellarbook.llm.quality_classifier import classify_quality, estimate_labels


def test_estimates_recover_labeller_accuracies():
    rng = np.random.default_rng(0)
    truth = rng.random(60_000) < 0.8
    rates = np.array([[0.95, 0.9, 0.8, 0.7], [0.7, 0.9, 0.85, 0.6]])
    right = rng.random((60_000, 4)) < np.where(truth[:, None], rates[0], rates[1])
    votes = np.where(rng.random((60_000, 4)) < 0.2, 0, np.where(right == truth[:, None], 1, 2))
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, accuracy = estimate_labels(patterns, counts)
    assert np.abs(accuracy - rates).max() < 0.05
    assert ((likely[place.ravel()] > 0.5) == truth).mean() > 0.93


def test_agrees_with_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality as label")
    scored = classify_quality(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").collect()
    for label, least in ((1, 0.97), (0, 0.9)):
        right = [r.kept == bool(label) for r in scored if r.label == label]
        assert sum(right) >= least * len(right)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "word", "x"), (3, "a b " * 40_000, "x"), (3, "a b " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    result = classify_quality(docs)
    assert sorted((r.doc_id or 0, r.kept) for r in result.collect())[1:3] == [(1, False), (2, False)]
    assert result.count() == 5 and classify_quality(docs.limit(0)).count() == 0
    assert classify_quality(docs.limit(2)).where("kept").count() == 0
