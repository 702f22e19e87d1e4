"""Held-out accuracy of the severity model on texts made up for the test."""

from __future__ import annotations

import random

from cellarbook.llm.toxicity import severity_of

SCHEMA = "doc_id long, text string, severity string"


def test_unseen_texts_and_word_forms(spark, made_up_texts):
    rng = random.Random(3)
    rows, toxic = [], {}
    for i, text in enumerate(made_up_texts(900, words=80)):
        words = text.split()
        toxic[i] = int(i % 3 == 0)
        for _ in range(toxic[i] * rng.randint(1, 9)):
            # "zorgul" and "vexat" are stems invented as insults for this test.
            words.insert(rng.randrange(80), rng.choice(["zorgul", "vexat"]) + rng.choice(["", "a", "ich", "ern", "ONE!!"]))
        rows.append((i, " ".join(words), "extra"))
    rows += [(1000, None, None), (1001, "", None), (1002, "Zorgulement " + rows[1][1], None), (1003, rows[1][1] * 300, None)]
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i < 450] + [(5, None), (None, 1)], "doc_id long, toxic int")
    result = {r.doc_id: r for r in severity_of(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert len(result) == len(rows)
    wrong = [i for i in range(450, 900) if result[i].toxic_text != bool(toxic[i])]
    assert len(wrong) <= 4
    assert [result[i].toxic_text for i in (1000, 1001, 1002, 1003)] == [False, False, True, False]
    mean = lambda low, high: sum(
        result[i].severity for i in toxic if toxic[i] and low <= sum("zorgul" in w or "vexat" in w for w in rows[i][1].split()) <= high
    )
    assert mean(8, 9) / max(1, mean(1, 1)) > 1


def test_no_labels_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "text", None)], SCHEMA)
    assert [r.toxic_text for r in severity_of(docs, labels).collect()] == [False]
    assert severity_of(docs.limit(0), labels).count() == 0
