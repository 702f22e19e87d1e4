"""Counts of all orders agree with applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from cellarbook.llm import filter_audit
from cellarbook.llm.filter_audit import filter_interactions

SCHEMA = "doc_id long, text string, lang string, mask string, part string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(rows):
    """The filters that each row fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows),
        }
        out.append({name for name, fail in fails.items() if fail})
    return out


def by_steps(rows, good, toxic):
    fails, out, shapley = failed(rows), {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [(d, f) for (d, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                failing = sum(name in f for _, f in own)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    failing - len(gone),
                    sum(f == {name} for _, f in own),
                    sum(d in good for d, _ in gone),
                    sum(d in toxic for d, _ in gone),
                ]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return sorted((*key, *value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items())


def made_up_rows():
    draw = random.Random(5)
    texts = []
    for _ in range(60):
        words = [f"w{draw.randrange(draw.choice([60, 3000]))}é" for _ in range(draw.choice([0, 20, 99, 100, 150]))]
        text = draw.choice([" ", "\n", " ", "  "]).join(words)
        texts.append(text.upper() if draw.random() < 0.2 else text + draw.choice(["", "", " #", "|"]))
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", "", None])) for i in range(150)]
    return rows + [(200, None, "en"), (201, "", "en"), (7, "same id", "en"), (7, "same id", "en"), (None, texts[0], "fr"), (None, "alone", None)]


def test_equals_applying_filters_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BUCKET_TEXTS", 16)
    rows = made_up_rows()
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 150, 2)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    marks = spark.createDataFrame([(i, int(g), int(t)) for i, g, t in labels] + [(0, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    result = filter_interactions(table, marks).select(COLUMNS).collect()
    expected = by_steps(rows, {i for i, g, _ in labels if g}, {i for i, _, t in labels if t})
    assert sorted(map(tuple, result)) == expected


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], SCHEMA), labels).count() == 0
