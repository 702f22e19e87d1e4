"""Piece encoding against the model's own encoder, and exact decoding."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cellarbook.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  two  blanks ", "Line\n\nbreak\tand\r\n", "世界 é é 🙂 \x00", "x" * 300, "▁ real ▁▁ signs", "aaaa aaaaaaaa",
       "Ciónmente ñosll THTHER!! ***", "    " * 20, "unbroken" * 9]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as source:
        return pieces.PieceModel(source.read())


def test_without_dropout_equals_the_library(model, made_up_texts):
    texts = [t for t in ODD if "▁" not in t] + made_up_texts(50)
    library = SentencePieceProcessor(model_file=MODEL)
    found = pieces.encode(model, pa.array(texts), np.zeros(len(texts), np.int64), 0, 0.0).to_pylist()
    for text, ids in zip(texts, found):
        assert ids == library.encode(text), text


def test_dropout_varies_and_decodes(model, made_up_texts):
    texts = pa.array(ODD + made_up_texts(50))
    variants = [np.full(len(texts), v) for v in (0, 1)]
    results = [pieces.encode(model, texts, v, 3, 0.3) for v in (variants[0], variants[0], variants[1])]
    assert results[0] == results[1] != results[2]
    plain = pieces.encode(model, texts, variants[0], 3, 0.0)
    assert len(results[0].flatten()) > len(plain.flatten())
    for ids in (*results, plain):
        assert pieces.decode(model, ids) == texts


def test_rounds_equal_the_agenda(model):
    rng = random.Random(2)
    units = [" " + "".join(rng.choices("theaironsd ", k=rng.randint(1, 25))) for _ in range(400)]
    keys = np.arange(400, dtype=np.uint64) * np.uint64(977)
    flat, counts = pieces.segment(model, pa.array(units), keys, 0.2)
    for unit, key, ids in zip(units, keys, np.split(flat, np.cumsum(counts)[:-1])):
        assert ids.tolist() == pieces.segment_by_agenda(model, unit, key, 0.2)


def test_table(spark):
    rows = [(i, t, "extra") for i, t in enumerate([None, *ODD, ODD[3]])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    result = pieces.encode_pieces(docs, MODEL).collect()
    assert len(result) == len(rows) and all(r.restored for r in result)
    assert pieces.encode_pieces(docs.limit(0), MODEL).count() == 0


def test_units_kept_between_batches_change_no_piece(model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_UNITS", 5)
    texts = pa.array(["one two three", None, "two  three four", "one two", "five six seven eight nine ten", "two three"])
    variants = np.array([0, 1, 0, 1, 2, 0])
    seen = pieces.SegmentedUnits(model)
    parts = [pieces.encode(model, texts.slice(i, 1), variants[i : i + 1], 7, 0.3, seen) for i in range(len(texts))]
    assert pa.concat_arrays(parts).equals(pieces.encode(model, texts, variants, 7, 0.3))
    assert len(seen.keys) <= 6


def test_each_occurrence_is_varied_on_its_own(model):
    """A word of few merges is split at about the dropout's rate, within a text and between texts."""
    found = pieces.encode(model, pa.array(["of " * 2000 + "of"] + ["of"] * 2000), np.arange(2001), 0, 0.1).to_pylist()
    plain = pieces.encode(model, pa.array(["of"]), np.zeros(1, np.int64), 0, 0.0).to_pylist()[0]
    assert len(plain) == 1
    assert 0.05 < 1 - found[0].count(plain[0]) / 2001 < 0.3
    assert 0.05 < sum(ids != plain for ids in found[1:]) / 2000 < 0.3


def test_reused_pieces_equal_segmenting_each_occurrence(model, made_up_texts):
    units = pa.array([" " + w for w in sorted({w for t in made_up_texts(5) for w in t.split()})] + [" the", " nation", " " + "unbroken" * 9])
    codes = np.tile(np.arange(len(units)), 20)
    keys = np.arange(len(codes), dtype=np.uint64) * np.uint64(977)
    flat, counts = pieces.SegmentedUnits(model).pieces_of(units, codes, keys, 0.1)
    for code, key, ids in zip(codes.tolist(), keys, np.split(flat, np.cumsum(counts)[:-1])):
        assert ids.tolist() == pieces.segment_by_agenda(model, units[code].as_py(), key, 0.1)
