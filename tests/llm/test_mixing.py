"""Targets, amounts and order of the source mix."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cellarbook.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: 3 * sizes[s] for s in over}


def make_rows():
    rng = random.Random(4)
    rows = []
    for source, count in (("a", 300), ("b", 4), ("c", 30), ("é", 60), (None, 20), ("empty", 2)):
        rows += [(source, " \n".join(["w"] * (0 if source == "empty" else rng.randint(1, 60)))) for _ in range(count)]
    rows += [("a", None), ("a", "")]
    return [(i, s, t, "extra") for i, (s, t) in enumerate(rows)]


def test_targets_and_taken_words(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    result = {r.doc_id: r for r in mixing.curriculum(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, source, text, _ in rows:
        assert result[doc_id].size == len((text or "").split())
        assert result[doc_id].taken <= 3 * result[doc_id].size
        sizes[source] += result[doc_id].size
        taken[source] += result[doc_id].taken
    targets = expected_targets(sizes)
    for r in result.values():
        assert r.target == pytest.approx(targets[r.source])
        assert r.source_size == sizes[r.source]
        assert taken[r.source] == pytest.approx(r.target, abs=1)
    again = {r.doc_id: r for r in mixing.curriculum(docs.repartition(5)).collect()}
    assert again == result


def test_positions_follow_the_schedule(spark):
    """The share of a late source grows over time, and the mix has no gaps."""
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10, "") for i in range(4000)], SCHEMA)
    rows = mixing.curriculum(docs).collect()
    starts = sorted((p, r.source) for r in rows for p in r.positions)
    half = len(starts) // 2
    late = [sum(s == "b" for _, s in part) for part in (starts[:half], starts[half:])]
    assert late[1] > 1.1 * late[0]
    assert starts[half][0] == pytest.approx(sum(r.size for r in rows) / 2, rel=0.02)


def test_mixed_documents_are_whole_and_repeated(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    known = {r[0]: r for r in rows}
    counts = defaultdict(int)
    for r in mixed.collect():
        assert tuple(r) == known[r.doc_id]
        counts[r.doc_id] += 1
    assert max(counts.values()) == 3


def test_texts_with_equal_ids_and_lengths_all_stay(spark):
    docs = spark.createDataFrame([(i, "a", f"text {n}", "") for i in (None, 7) for n in range(20)], SCHEMA)
    mixed = [(r.doc_id, r.text) for r in mixing.mixed_documents(docs).collect()]
    assert len(mixed) == 40 and set(mixed) == {(r.doc_id, r.text) for r in docs.collect()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.curriculum(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
