"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from cellarbook.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, node string"


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = (
            {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
            if len(words) >= width
            else {tuple(words)} - {()}
        )
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def found(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, SCHEMA)
    return {
        r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, width, percent).collect()
    }


def test_groups_equal_brute_force(spark, made_up_texts):
    rng = random.Random(5)
    texts = []
    for text in made_up_texts(40, words=120):
        texts += [text] + [edited(rng, text, rng.randint(0, 9)) for _ in range(rng.randint(0, 6))]
    passage = made_up_texts(1, words=70, seed=9)[0]
    texts += [f"{passage} {text}" for text in made_up_texts(20, words=60, seed=3)]
    texts += ["", None, " \t\n ", "one", "ONE", "one two", "one two", "ONE two", "É x", "é x", "a " * 3000]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, text, "extra") for i, text in enumerate(texts)]
    assert found(spark, rows, 3, 85) == brute_force(rows, 3, 85)
    assert found(spark, rows, 5, 80) == brute_force(rows, 5, 80)


def test_large_group_and_widespread_passage(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(nd, "SHORT_LIST", 6)
    monkeypatch.setattr(nd, "BLOCK_ROWS", 16)
    rng = random.Random(7)
    base, passage = made_up_texts(2, words=150, seed=2)
    texts = [edited(rng, base, rng.randint(0, 12)) for _ in range(90)] + [base] * 20
    texts += [f"{passage} {text}" for text in made_up_texts(60, words=80, seed=4)]
    texts += [f"{passage} {text}" for text in made_up_texts(40, words=9, seed=6)]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    assert found(spark, rows, 3, 85) == brute_force(rows, 3, 85)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert found(spark, [], 5, 80) == {}
    rows = [(2, "a b c d e f", ""), (2, "a b c d e f", ""), (None, "a b c d e f", ""), (None, "x", "")]
    result = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.component_id or 0, r.kept) for r in result) == [
        (False, 2, True), (False, 2, True), (True, 0, True), (True, 2, False),
    ]
