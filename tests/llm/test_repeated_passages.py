"""Repeated passages agree with a search of every window in every earlier text."""

from __future__ import annotations

import random

import pytest

from cellarbook.llm import repeated_passages
from cellarbook.llm.repeated_passages import repeated_passages as find

SCHEMA = "doc_id long, text string, removed string"


def by_search(rows, length):
    """Expected ``(doc_id, n_bytes, parts, kept)`` of each row."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            if doc is not None:
                first[data[i : i + length]] = min(doc, first.get(data[i : i + length], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - length + 1):
            if doc is not None and first[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), list(zip(edges[::2], edges[1::2])), kept))
    return sorted(out, key=repr)


def found(spark, rows, length):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    result = find(table, length).collect()
    return sorted(
        ((r.doc_id, r.n_bytes, [(p.start, p.end) for p in r.removed], bytes(r.kept)) for r in result), key=repr
    )


def made_up_texts(seed):
    """Random texts over few letters with copied passages, exact copies and odd rows."""
    draw = random.Random(seed)
    texts = ["".join(draw.choices("abé \n", k=draw.randrange(0, 400))) for _ in range(40)]
    for _ in range(60):
        source, target = draw.choice(texts), draw.randrange(40)
        start, size = draw.randrange(len(source) + 1), draw.randrange(10, 150)
        place = draw.randrange(len(texts[target]) + 1)
        texts[target] = texts[target][:place] + source[start : start + size] + texts[target][place:]
    rows = list(enumerate(texts + [texts[3], texts[3], None, "", "a" * 300, "a" * 200]))
    draw.shuffle(rows)
    return rows + [(5, texts[9]), (5, texts[9]), (None, texts[2]), (-4, texts[7])]


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 12), (3, 20)])
def test_equals_search_of_all_windows(spark, monkeypatch, seed, length):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5000)
    rows = made_up_texts(seed)
    assert found(spark, rows, length) == by_search(rows, length)


def test_small_blocks_and_slices_change_nothing():
    """Blocks of a few texts that answer each other, with slices shorter than a text."""
    import pyarrow as pa

    rows = sorted((r for r in made_up_texts(4) if r[0] is not None), key=lambda r: r[0])
    size, length = repeated_passages.SLICE_BYTES, 30
    repeated_passages.SLICE_BYTES = 64
    try:
        docs, texts = pa.array([r[0] for r in rows]), pa.array([r[1] or "" for r in rows], pa.large_string())
        block = repeated_passages.Block(texts, docs, length, 1)
        windows = None
        for number in range(repeated_passages.PASSES):
            windows, digits = block.digits(number, windows)
            windows = block.settle(number, windows, digits, {0: bytes(len(digits.keys) // 8 + 1)})
        gone = block.removed(windows)
    finally:
        repeated_passages.SLICE_BYTES = size
    expected = by_search(rows, length)
    got = []
    for (doc, _), start, end in zip(rows, block.ends, block.ends[1:]):
        got.append((doc, bytes(block.data[start:end][~gone[start:end]])))
    assert sorted(got) == sorted((d, kept) for d, _, _, kept in expected)


def test_empty_table(spark):
    assert found(spark, [], 50) == []


def test_copies_of_whole_texts_are_settled_as_runs():
    """The first of several equal texts does not go on with each of its windows."""
    import pyarrow as pa

    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(3)]  # made up
    texts += [*texts, texts[0][:1000] + "-" + texts[0][1000:]]
    block = repeated_passages.Block(pa.array(texts, pa.large_string()), pa.array(range(7)), 50, 1)
    windows = None
    for number in range(2):
        windows, digits = block.digits(number, windows)
        windows = block.settle(number, windows, digits, {0: bytes(len(digits.keys) // 8 + 1)})
    assert 0 < windows.counts.sum() < 200
    assert all(abs(start % 12_000 - 975) < 100 for start in windows.starts)
