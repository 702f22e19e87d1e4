"""Digests, roots and proofs agree with a tree that is built by hand."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from cellarbook.llm.dataset_manifest import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, lo string, tree string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of the nodes, and for each node the digests to its left and right on every level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    paths[member].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def by_hand(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    lower = {lang: climb([leaf(r) for r in trees[lang]]) for lang in langs}
    root, upper = climb([lower[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for row, path in zip(trees[lang], lower[lang][1]):
            path = path + above
            copy = row
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                copy = (*row[:4], row[4].translate(CAPITALS))
            folded = leaf(copy)
            for left, right in path:
                folded = digest(*left, folded, *right)
            proof = digest(*(x for left, right in path for x in left + right))
            out.append((row[0], leaf(row), lower[lang][0], root, proof, folded, folded == root))
    return sorted(out, key=repr)


def made_up_rows(sizes):
    draw = random.Random(1)
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            text = draw.choice(["Éa B", "lower", "", None, "X" * 5000, f"Text {len(rows)}"])
            rows.append((len(rows), draw.choice(["site", None]), lang, draw.choice([3, None]), text))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 75, None: 9, "": 8, "ü": 1, "z": 64, "de": 2}, {"en": 1}, {"en": 20}, {f"l{i}": 1 + i % 3 for i in range(11)}],
)
def test_equals_tree_by_hand(spark, tmp_path, sizes):
    rows = made_up_rows(sizes)
    if len(rows) > 50:
        rows += [rows[0], (None, None, "en", None, "a"), (None, None, "en", None, "B"), (rows[1][0], "s", "en", 1, "other text")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = verified_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, result), key=repr) == by_hand(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert verified_documents(spark, str(tmp_path)).count() == 0
