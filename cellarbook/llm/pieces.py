"""Piece encoding with seeded merge-dropout, and decoding.

A text is split into units, each a word with the blanks before it; merges never
cross units. An agenda offers the possible merges of neighbouring pieces, best
score first. A hash of the document, the word's place in it and the merge's place
in the word decides whether a merge is skipped, so equal seeds give equal
segmentations and every occurrence of a word is varied on its own. Whatever is skipped, the pieces spell the text, so decoding restores it.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from cellarbook.llm.token_files import ragged
from cellarbook.llm.words import coded, hash_strings, scramble, small_batches, text_index

DROPOUT = 0.1
AGENDA_CHARS = 48
BATCH_BYTES = 1 << 19
KEPT_UNITS = 200_000
BLANK = "▁"
NO_MERGE = np.iinfo(np.int32).max


class PieceModel:
    """Pieces, merges and byte pieces of a byte-pair model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(source.vocab_size())]
        special = {i for i in range(len(names)) if source.is_control(i) or source.is_unknown(i) or source.is_byte(i)}
        self.ids = {p.replace(BLANK, " "): i for i, p in enumerate(names) if i not in special}
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.bytes_of = [b"" if i in special else p.replace(BLANK, " ").encode() for i, p in enumerate(names)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.bytes_of[i] = bytes([value])
        order = {s: r for r, s in enumerate(sorted({source.get_score(i) for i in range(len(names))}, reverse=True))}
        self.rank = np.array([order[source.get_score(i)] for i in range(len(names))], dtype=np.int32)
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        merges = {
            self.ids[p[:k]] * len(names) + self.ids[p[k:]]: i
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        }
        self.pairs = np.array(sorted(merges))
        self.merged = np.array([merges[k] for k in self.pairs.tolist()])

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that two neighbours make, or -1."""
        key = left.astype(np.int64) * len(self.rank) + right
        place = np.searchsorted(self.pairs, key).clip(max=len(self.pairs) - 1)
        return np.where((self.pairs[place] == key) & (left >= 0) & (right >= 0), self.merged[place], -1)


def _merge_hash(start, middle, end) -> np.ndarray:
    """Hash of the place in a unit where two pieces meet at ``middle``."""
    place = (np.asarray(start, np.uint64) << np.uint64(42)) ^ (np.asarray(middle, np.uint64) << np.uint64(21)) ^ np.asarray(end, np.uint64)
    return scramble(np.atleast_1d(place))


def _skipped(key, merges: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the keyed hash skips each merge."""
    return scramble(merges ^ key) < np.uint64(min(dropout, 1 - 1e-12) * 2.0**64)


def segment_by_agenda(model: PieceModel, unit: str, key: np.uint64, dropout: float, merges: list | None = None) -> list[int]:
    """Pieces of one unit: merges leave a heap by score, then from the left.

    ``merges`` collects the start, middle and end of each merge.
    """
    piece = model.of_char[[ord(c) for c in unit]].tolist()
    end, before, after = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
    agenda = []

    def offer(lefts: list[int]) -> None:
        lefts = [i for i in lefts if i >= 0 and after[i] < len(piece)]
        if lefts:
            rights = [after[i] for i in lefts]
            made = model.merge(np.array([piece[i] for i in lefts]), np.array([piece[i] for i in rights]))
            skip = _skipped(key, _merge_hash(lefts, rights, [end[i] for i in rights]), dropout)
            for i, j, m, s in zip(lefts, rights, made.tolist(), skip.tolist()):
                if m >= 0 and not s:
                    heapq.heappush(agenda, (int(model.rank[m]), i, j, end[j], m))

    offer(list(range(len(piece) - 1)))
    while agenda:
        _, i, j, stop, made = heapq.heappop(agenda)
        if piece[i] is None or piece[j] is None or after[i] != j or end[j] != stop:
            continue
        if merges is not None:
            merges.append((i, j, stop))
        piece[i], piece[j], end[i], after[i] = made, None, stop, after[j]
        if after[i] < len(piece):
            before[after[i]] = i
        offer([before[i], i])
    return [(p if p >= 0 else -1 - ord(unit[i])) for i, p in enumerate(piece) if p is not None]


def segment(
    model: PieceModel, units: pa.Array, keys: np.ndarray, dropout: float, merges: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of many short units at once, and how many each has.

    Every round takes the first merge off the agenda of each unit. Characters
    without a piece come out as minus one minus their code point. ``merges``
    collects the units and hashes of the merges.
    """
    sizes = pc.utf8_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le", "surrogatepass"), np.int32)
    unit = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    start = ragged(np.zeros(len(sizes), np.int64), sizes).astype(np.int32)
    piece = np.where(model.of_char[chars] >= 0, model.of_char[chars], -1 - chars)
    end = start + 1

    def offers(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of merging each position in ``i`` with the next one."""
        i = i[i + 1 < len(unit)] if len(i) else i
        joined = np.flatnonzero(unit[i] == unit[i + 1])
        made = np.full(len(i), -1, np.int32)
        a = i[joined]
        made[joined] = model.merge(piece[a], piece[a + 1])
        maybe = np.flatnonzero(made >= 0)
        a = i[maybe]
        if dropout:
            made[maybe[_skipped(keys[unit[a]], _merge_hash(start[a], start[a + 1], end[a + 1]), dropout)]] = -1
        return np.where(made >= 0, model.rank[made], NO_MERGE), made

    done = []
    rank, made = np.full(len(unit), NO_MERGE, np.int32), np.full(len(unit), -1, np.int32)
    if len(unit):
        rank[:-1], made[:-1] = offers(np.arange(len(unit) - 1))
    while len(unit):
        first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        best = np.minimum.reduceat(rank, first)
        counts = np.diff(np.r_[first, len(unit)])
        active = np.repeat(best < NO_MERGE, counts)
        done.append((unit[~active], piece[~active]))
        hit = np.flatnonzero((rank == np.repeat(best, counts)) & active)
        hit = hit[np.r_[True, unit[hit[1:]] != unit[hit[:-1]]]] if len(hit) else hit
        if merges is not None:
            merges.append((unit[hit], _merge_hash(start[hit], start[hit + 1], end[hit + 1])))
        piece[hit], end[hit] = made[hit], end[hit + 1]
        keep = active.copy()
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        unit, start, end, piece, rank, made = (x[keep] for x in (unit, start, end, piece, rank, made))
        hit = place[hit]
        rank[hit], made[hit] = NO_MERGE, -1
        changed = np.r_[hit, hit[hit > 0] - 1]
        changed = changed[changed + 1 < len(unit)]
        rank[changed], made[changed] = offers(changed)
    owner = np.concatenate([u for u, _ in done] or [unit])
    order = np.argsort(owner, kind="stable")
    pieces = np.concatenate([p for _, p in done] or [piece])[order]
    return pieces, np.bincount(owner, minlength=len(sizes))


def _with_bytes(model: PieceModel, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spell characters without a piece by the pieces of their UTF-8 bytes."""
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces, counts
    chars, code = np.unique(-1 - pieces[odd], return_inverse=True)
    spelled = [model.byte_ids[list(chr(c).encode())] for c in chars.tolist()]
    sizes = np.ones(len(pieces), np.int64)
    sizes[odd] = np.array([len(s) for s in spelled])[code]
    out = np.repeat(pieces, sizes)
    out[np.repeat(pieces < 0, sizes)] = np.concatenate([spelled[c] for c in code])
    owner = np.repeat(np.arange(len(counts)), counts)
    return out, np.bincount(owner, sizes, minlength=len(counts)).astype(np.int64)


class SegmentedUnits:
    """Keeps what each unit gives without dropout for later batches of the same task.

    An occurrence that skips none of the merges made without dropout has the same
    pieces; only the others are segmented anew. A new unit that a batch has only once
    is segmented for its occurrence alone and not kept. Beyond ``KEPT_UNITS`` units only
    those of the latest batch are kept, which bounds the memory and changes no result.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.keys, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.places = np.zeros((3, 0), np.int64)  # start in the pool, number of pieces, number of merges after them

    def pieces_of(self, units: pa.Array, codes: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the occurrences ``units[codes]``, each varied by its key, and how many each has."""
        repeated = np.bincount(codes, minlength=len(units)) > 1
        starts, counts, merges = self._undropped(units, repeated if dropout else np.ones(len(units), bool))[:, codes]
        changed = starts < 0
        if dropout:
            skipped = _skipped(np.repeat(keys, merges), self.pool[ragged(starts + counts, merges)], dropout)
            changed[np.repeat(np.arange(len(codes)), merges)[skipped]] = True
        anew, counts[changed] = _segment_all(self.model, units.take(pa.array(codes[changed])), keys[changed], dropout)
        fresh = np.repeat(changed, counts)
        pieces = np.zeros(len(fresh), np.int32)
        pieces[fresh] = anew
        pieces[~fresh] = self.pool[ragged(starts[~changed], counts[~changed])]
        return pieces, counts

    def _undropped(self, units: pa.Array, wanted: np.ndarray) -> np.ndarray:
        """Places of distinct units in the pool; unknown ones are segmented and added if wanted, else start at -1."""
        keys = hash_strings(units)
        place = np.searchsorted(self.keys, keys)
        known = (np.append(self.keys, np.uint64(0))[place] == keys) & (place < len(self.keys))
        found = np.repeat([[-1], [0], [0]], len(keys), axis=1)
        found[:, known] = self.places[:, place[known]]
        new = np.flatnonzero(~known & wanted)
        if not len(new):
            return found
        made = []
        pieces, counts = _segment_all(self.model, units.take(pa.array(new)), keys[new], 0.0, made)
        owner, hashes = (np.concatenate(x) for x in zip(*made)) if made else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        merges = np.bincount(owner, minlength=len(new))
        starts = np.cumsum(counts + merges) - counts - merges
        added = np.zeros((counts + merges).sum(), np.uint64)
        added[ragged(starts, counts)] = pieces
        added[ragged(starts + counts, merges)] = hashes[np.argsort(owner, kind="stable")]
        found[:, new] = len(self.pool) + starts, counts, merges
        self.pool = np.concatenate([self.pool, added])
        if len(self.keys) + len(new) > KEPT_UNITS:
            sizes = found[1] + found[2]
            self.pool = self.pool[ragged(found[0], sizes)]
            found[0] = np.where(found[0] < 0, -1, np.cumsum(sizes) - sizes)
            held = found[0] >= 0
            self.keys, self.places = keys[held], found[:, held]
        else:
            self.keys, self.places = np.concatenate([self.keys, keys[new]]), np.concatenate([self.places, found[:, new]], axis=1)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places = self.keys[order], self.places[:, order]
        return found


def encode(
    model: PieceModel, texts: pa.Array, text_keys: np.ndarray, seed: int, dropout: float, seen: SegmentedUnits | None = None
) -> pa.ListArray:
    """Piece ids of each text; its key and the places of its words vary the segmentation.

    ``seen`` carries the segmented units from one call to the next.
    """
    seen = seen or SegmentedUnits(model)
    texts = pc.fill_null(texts, "")
    text_keys = scramble(text_keys.astype(np.uint64) + scramble(np.array([seed + 1]).astype(np.uint64)))
    filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    more_blanks = pc.match_substring_regex(texts, "^ |  | $").to_numpy(zero_copy_only=False)
    parts = []
    for rows in (np.flatnonzero(filled & ~more_blanks), np.flatnonzero(filled & more_blanks)):
        if not len(rows):
            continue
        chosen = texts.take(pa.array(rows))
        if more_blanks[rows[0]]:
            words, prefix = coded(pa.array([re.findall(" +[^ ]*", " " + t) for t in chosen.to_pylist()])), ""
        else:
            words, prefix = coded(pc.split_pattern(chosen, " ")), " "
        text = text_index(words)
        place = (np.arange(len(text)) - words.starts[text]).astype(np.uint64)
        units = pc.binary_join_element_wise(prefix, words.dictionary, "")
        flat, counts = seen.pieces_of(units, words.codes, scramble(text_keys[rows][text] + place), dropout)
        total = np.concatenate([[0], np.cumsum(counts)])[words.starts]
        parts.append((rows, flat, np.diff(total)))
    sizes = np.zeros(len(texts), np.int64)
    for rows, _, counts in parts:
        sizes[rows] = counts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.zeros(offsets[-1], np.int32)
    for rows, flat, counts in parts:
        ids[ragged(offsets[rows], counts)] = flat
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids))


def _segment_all(
    model: PieceModel, units: pa.Array, keys: np.ndarray, dropout: float, merges: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Segment short units together and each long one by its own agenda."""
    long = pc.utf8_length(units).to_numpy(zero_copy_only=False) > AGENDA_CHARS
    made = None if merges is None else []
    short_pieces, short_counts = segment(model, units.filter(pa.array(~long)), keys[~long], dropout, made)
    if made:
        merges += [(np.flatnonzero(~long)[unit], hashes) for unit, hashes in made]
    agendas = []
    for i in np.flatnonzero(long).tolist():
        made = None if merges is None else []
        agendas.append(np.array(segment_by_agenda(model, units[i].as_py(), keys[i], dropout, made)))
        if made:
            merges.append((np.full(len(made), i), _merge_hash(*zip(*made))))
    counts = np.zeros(len(units), np.int64)
    counts[~long], counts[long] = short_counts, [len(a) for a in agendas]
    starts = np.cumsum(counts) - counts
    pieces = np.zeros(counts.sum(), np.int32)
    pieces[ragged(starts[~long], short_counts)] = short_pieces
    pieces[ragged(starts[long], counts[long])] = np.concatenate([*agendas, np.zeros(0, np.int64)])
    return _with_bytes(model, pieces, counts)


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """Texts that the piece ids spell, without the blank that encoding puts in front."""
    spelled = pa.array(model.bytes_of, pa.binary()).take(ids.flatten())
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled), pa.scalar(b"", pa.binary()))
    return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


@lru_cache(maxsize=1)
def _model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0, vary_by: tuple = ("doc_id",)) -> DataFrame:
    """Add each text's ``piece_ids`` and ``restored``: they decode to the same text.

    A null or empty text has no pieces. A hash of the columns ``vary_by`` varies the segmentation;
    ``dropout`` 0 gives the model's own. Columns with these names are replaced.
    """
    with open(model_file, "rb") as source:
        definition = source.read()
    docs = docs.drop("piece_ids", "restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(definition)
        seen = SegmentedUnits(model)
        for batch in small_batches(batches, limit=BATCH_BYTES):
            *columns, key = batch.columns
            text = pc.fill_null(batch.column("text"), "")
            ids = encode(model, text, key.to_numpy(), seed, dropout, seen)
            same = pc.equal(decode(model, ids), text)
            yield pa.RecordBatch.from_arrays([*columns, ids, same], [*batch.schema.names[:-1], "piece_ids", "restored"])

    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    key = F.xxhash64(F.lit(seed), *vary_by).alias("piece_key")
    return docs.select("*", key).mapInArrow(run, StructType([*docs.schema.fields, *added]))


def document_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Piece ids of every row of ``documents``.

    ``tokenizer_folder`` holds the piece model and defaults to ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")
