"""Token files against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellarbook.llm import token_files
from cellarbook.llm.token_files import SequenceFile, encode_words, read_documents, write_tokens
from cellarbook.llm.words import words_of
from cellarbook.session import new_table_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_round_trip_and_random_access(spark, made_up_texts):
    odd = [None, "", " ", "Don't  stop\n\nNOW!! it's 123 #2 ΌΣΟΣ İi ǅ", "é ́x ﬁ", "x<|endoftext|>y <|startoftext|>",
           "　wide space\x1c\x85", "世界 مرحبا 🙂🙂", "a" * 3000, "long text " * 20_000]
    rows = [(7 * i % 101, t, "extra") for i, t in enumerate(odd + made_up_texts(80))] + [(None, "no id", "")]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected, start, stream = [], 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
        stream.append(ids)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = write_tokens(docs, new_table_path(spark, "t"), TOKENIZER, end_id=2, length=16)
    assert [tuple(r) for r in read_documents(files).orderBy("start").collect()] == expected

    stream = np.concatenate(stream)
    for row in files.collect():
        file, part = SequenceFile(f"{row.file}.arrow"), stream[row.start : row.start + row.n_tokens]
        for index in (0, (len(part) - 1) // 16):
            ids, mask = (x.to_numpy(zero_copy_only=False) for x in file.sequence(index))
            assert len(ids) == len(mask) == 16
            assert ids[mask].tolist() == part[16 * index : 16 * index + 16].tolist()


def test_files_of_several_batches_read_back_whole(spark, made_up_texts, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES", 500)
    texts, tokenizer = made_up_texts(60), Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    files = write_tokens(docs, new_table_path(spark, "t"), TOKENIZER, end_id=2, length=16)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in read_documents(files).collect()}
    ids = [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4") for text in texts]
    assert found == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_words_of_letters_marks_and_special_tokens():
    """Made-up words whose letters, punctuation or special tokens lie close together."""
    with open(TOKENIZER, encoding="utf-8") as source:
        definition = source.read()
    words = ["end.", "end", "End?!", "it's,", "o'", "İi", "é", "e\u0301.",
             "x<|endoftext|>", "<|endoftext|>", "|>", "—,", "9.", "a1%%", "ﬁ#", "ß$$"]
    texts, tokenizer = [" ".join(words), *words], Tokenizer.from_str(definition)
    ids, counts = encode_words(words_of(pa.array(texts)), definition)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_tokens(docs, new_table_path(spark, "t"), TOKENIZER, 2)).count() == 0


def test_small_batches_reuse_frequent_words(made_up_texts, monkeypatch):
    """Kept words change no id, are no longer than allowed, and make way for others."""
    monkeypatch.setattr(token_files, "FREQUENT_WORDS", 50)
    with open(TOKENIZER, encoding="utf-8") as source:
        definition = source.read()
    tokenizer, kept = Tokenizer.from_str(definition), token_files._frequent_words(definition)
    texts, most = made_up_texts(60) + ["x" * 500 + " " + "x" * 500], 0
    for first in range(0, len(texts), 5):
        batch = texts[first : first + 5]
        ids, counts = encode_words(words_of(pa.array(batch)), definition)
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]
        most = max(most, len(kept))
    assert 0 < most < 2000 and max(map(len, kept)) <= token_files.FREQUENT_LENGTH
