"""Token ids in Arrow files of equal-length sequences.

All texts form one stream of ids in ascending ``doc_id`` order, each document
closed by an end id. The stream is cut into sequences of one length. A file holds
record batches with two fixed-size-list columns, ``ids`` (in the smallest type that
holds the vocabulary) and ``mask`` (false for padding), so any sequence is found by arithmetic and read in place. A
second small file lists the documents and their numbers of ids.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellarbook.llm.storage import stored
from cellarbook.llm.words import Words, small_batches, words_of
from cellarbook.session import new_table_path

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256
WORDS_PER_CALL = 1000
TEXT_BYTES = 4 << 20  # text encoded at a time; a task's memory is some forty times as much
FREQUENT_WORDS = 400_000
FREQUENT_LENGTH = 40


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + counts[i] - 1`` of all i, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _frequent_words(definition: str) -> dict[str, bytes]:
    """Ids of words that this process met lately, as 32-bit integers."""
    return {}


@lru_cache(maxsize=2)
def _word_ends(definition: str) -> np.ndarray | None:
    """For each id, whether it ends a word.

    None if the tokenizer does not mark ends, or may join letters with the punctuation after them.
    """
    tokenizer = _tokenizer(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    letter, *marks = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", *punctuation))
    joined = [tokenizer.encode(f"a{x}", add_special_tokens=False).ids for x in punctuation]
    if not suffix or joined != [letter + mark for mark in marks]:
        return None
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return ends


def _cut(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    data, ends = ids.astype(np.uint32).tobytes(), (4 * ends).tolist()
    return (data[start:end] for start, end in zip([0, *ends], ends))


def _encode_distinct(distinct: list[str], definition: str) -> Iterator[bytes]:
    """Ids of each word, as 32-bit integers."""
    tokenizer = _tokenizer(definition)
    marker_id, marker = min((i, str(t.content)) for i, t in tokenizer.get_added_tokens_decoder().items())
    for first in range(0, len(distinct), WORDS_PER_CALL):
        some = distinct[first : first + WORDS_PER_CALL]
        joined = marker.join(some)
        if joined.count(marker) == len(some) - 1:  # a special token parts the words
            found = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.int64)
            place, keep = np.cumsum(found == marker_id), found != marker_id
        else:
            encoded = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            found, place, keep = np.array(encoded.ids), np.array(encoded.word_ids), slice(None)
        yield from _cut(found[keep], np.cumsum(np.bincount(place[keep], minlength=len(some))))


def _encode_letters(distinct: list[str], definition: str) -> Iterator[bytes]:
    """The same for words of letters only, which mostly need no special token between them."""
    tokenizer, is_end = _tokenizer(definition), _word_ends(definition)
    for first in range(0, len(distinct), WORDS_PER_CALL):
        some = distinct[first : first + WORDS_PER_CALL]
        found = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids)
        ends = np.flatnonzero(is_end[found]) + 1
        yield from _cut(found, ends) if len(ends) == len(some) else _encode_distinct(some, definition)


def _ids_of(distinct: list[str], definition: str) -> list[bytes]:
    """Ids of each word; letters and the punctuation after them are looked up apart."""
    known = _frequent_words(definition)
    if len(known) > FREQUENT_WORDS:  # the oldest make way
        for part in list(islice(known, len(known) - FREQUENT_WORDS // 2)):
            del known[part]
    apart, stems = _word_ends(definition) is not None, distinct
    if apart:
        stems = [stem if stem.isalpha() else word for word in distinct for stem in (word.rstrip(punctuation),)]
    tails = [word[len(stem) :] for word, stem in zip(distinct, stems)]
    new = [part for part in {*stems, *tails} if part and part not in known]
    letters = [part for part in new if apart and part.isalpha()]
    others = [part for part in new if not (apart and part.isalpha())]
    known.update(zip(letters, _encode_letters(letters, definition)))
    known.update(zip(others, _encode_distinct(others, definition)))
    ids = [known[stem] + known[tail] if tail else known[stem] for stem, tail in zip(stems, tails)]
    for part in new:
        if len(part) > FREQUENT_LENGTH:
            del known[part]
    return ids


def encode_words(words: Words, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts and the number of ids of each.

    For a tokenizer with a special token that never joins words and drops blanks. Every distinct word is
    encoded once and its ids are copied to all places where it occurs. Short words are kept for the next
    batches, so that these can be small.
    """
    ids = _ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist(), definition)
    flat = np.frombuffer(b"".join(ids), np.uint32)
    counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts = np.cumsum(counts) - counts
    of_word = counts[words.codes]
    total = np.concatenate([[0], np.cumsum(of_word)])[words.starts]
    return flat[ragged(starts[words.codes], of_word)], np.diff(total)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them as an Arrow file."""

    def __init__(self, sink, length: int, largest_id: int) -> None:
        self.length, self.pending, self.waiting, self.type = length, [], 0, np.min_scalar_type(largest_id)
        ids = pa.list_(pa.from_numpy_dtype(self.type), length)
        self.schema = pa.schema({"ids": ids, "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.pending.append(ids.astype(self.type))
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._write(self.waiting - self.waiting % (self.length * BATCH_SEQUENCES))

    def _write(self, count: int) -> None:
        stream = np.concatenate([*self.pending, np.zeros(0, self.type)])
        self.pending, self.waiting = [stream[count:]], len(stream) - count
        for first in range(0, count, self.length * BATCH_SEQUENCES):
            ids = stream[first : min(count, first + self.length * BATCH_SEQUENCES)]
            pad = -len(ids) % self.length
            mask = np.arange(len(ids) + pad) < len(ids)
            ids = np.concatenate([ids, np.zeros(pad, self.type)])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        self._write(self.waiting)
        self.file.close()


class SequenceFile:
    """Random access to the sequences of a written file."""

    def __init__(self, path: str) -> None:
        store, place = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(place) if local else store.open_input_file(place))
        self.length = self.file.schema.field("ids").type.list_size
        self.batch, self.columns = -1, []

    def _load(self, batch: int) -> None:
        if batch != self.batch:
            record = self.file.get_batch(batch)
            self.batch, self.columns = batch, [c.flatten() for c in record.columns]

    def sequence(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of one sequence, without a copy of local files."""
        self._load(index // BATCH_SEQUENCES)
        return tuple(c.slice(index % BATCH_SEQUENCES * self.length, self.length) for c in self.columns)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the file's stream from ``start`` on."""
        size, parts = self.length * BATCH_SEQUENCES, [np.zeros(0, np.uint8)]
        for batch in range(start // size, -(-(start + count) // size)):
            self._load(batch)
            parts.append(self.columns[0].to_numpy()[max(0, start - batch * size) : start + count - batch * size])
        return np.concatenate(parts)


def _uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode all texts and write them to ``folder``; returns one row per file.

    The folder must be on storage that all executors share. Documents go to files by
    ranges of ``doc_id``, null first; rows that share an id are ordered by text. A
    null text has no ids but the end id. A file's name is new for each attempt of a
    task, and the returned table names those that count: ``part`` (order), ``file``,
    ``n_tokens`` and ``start``, the number of ids in all files before it.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    largest_id = max(end_id, _tokenizer(definition).get_vocab_size() - 1)
    folder = _uri(folder)
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        writer, total = None, 0
        index_schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        for batch in small_batches(batches, limit=TEXT_BYTES):
            if writer is None:
                sinks = [store.open_output_stream(f"{place}/{name}{end}") for end in (".arrow", ".docs.arrow")]
                writer, index = SequenceWriter(sinks[0], length, largest_id), pa.ipc.new_file(sinks[1], index_schema)
            ids, counts = encode_words(words_of(batch.column("text")), definition)
            writer.add(np.insert(ids, np.cumsum(counts), end_id))
            index.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts + 1)], schema=index_schema))
            total += int(counts.sum()) + len(counts)
        if writer is not None:
            for part_of_file in (writer, index, *sinks):
                part_of_file.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "n_tokens": total}])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = stored(ordered.mapInArrow(run, "part long, file string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Documents of written files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                tokens, place = SequenceFile(f"{file}.arrow"), 0
                store, path = fs.FileSystem.from_uri(f"{file}.docs.arrow")
                with store.open_input_file(path) as source:
                    documents = pa.ipc.open_file(source).read_all()
                counts = documents.column("n_tokens").to_numpy()
                starts = np.cumsum(counts) - counts
                sums = [zlib.crc32(tokens.ids(s, n).astype("<u4")) for s, n in zip(starts.tolist(), counts.tolist())]
                doc_id = documents.column("doc_id").combine_chunks()  # written in several batches
                columns = [doc_id, pa.array(starts + start), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A number keeps Spark from merging the partitions of this small table.
    return files.repartition(max(1, files.count()), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place and checksum of every document in the token files of ``documents``.

    ``tokenizer_folder`` holds the tokenizer and defaults to ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_documents(write_tokens(docs, new_table_path(spark, "tokens"), tokenizer, end_id=2))
