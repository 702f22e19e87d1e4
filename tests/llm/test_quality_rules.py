"""Counts of the quality rules against plain Python, and what the distances catch."""

from __future__ import annotations

import re

from cellarbook.llm.quality_rules import quality_rules
from cellarbook.llm.text_measures import COMMON_WORDS

SCHEMA = "doc_id long, text string, lang string, n_words string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_and_decisions(spark, made_up_texts):
    common = COMMON_WORDS["en"].split()
    prose = [" ".join(w for pair in zip(t.split(), common * 9) for w in pair) for t in made_up_texts(60, words=120)]
    odd = [None, "", " \n\t", "a", "x\n\nx\n x\nx", "é ü\r\nß|*", "w " * 9, " ".join("abcdefghij" * 3),
           "one two three four five six seven eight " * 2 + "nine " + "one two three four five six seven eight",
           "\x1c\x85 a b", "long " * 50_000]
    junk = [" ".join(w.upper() + "$$$" for w in t.split()) for t in made_up_texts(5, words=120, seed=8)]
    rows = [(i, t, "en" if i % 9 else None, "x") for i, t in enumerate(prose + odd + junk)]
    result = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(result) == len(rows)
    for doc_id, text, *_ in rows:
        r = result[doc_id]
        if len(text or "") < 10_000:
            assert tuple(r)[1:6] == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(result[i].kept for i in range(len(prose)))
    assert not any(result[i].kept for i in range(len(prose) + len(odd), len(rows)))


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
