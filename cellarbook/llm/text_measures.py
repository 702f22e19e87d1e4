"""Counts that describe the form of a text, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarbook.llm.words import Words, coded, hash_strings, scramble, text_index, window_hashes, words_of

# Kinds of characters; what none of the patterns matches counts as "other".
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "letter": r"[\p{Lo}\p{Lm}\p{Lt}\p{M}]",
    "digit": r"\p{N}",
    "stop": r"[.,;:?'\"()\-]",
}
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WIDTH = 8

# Frequent function words of some languages.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be this by at from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un une du est dans que pour qui au par sur ne la pas",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}


def sum_by_text(words: Words, of_word: np.ndarray) -> np.ndarray:
    """Sum over each text's words of a value that is given per distinct word."""
    total = np.zeros(len(words.codes) + 1, dtype=np.int64 if of_word.dtype.kind in "iub" else np.float64)
    np.cumsum(of_word[words.codes], out=total[1:])
    return total[words.starts[1:]] - total[words.starts[:-1]]


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Number of matches of a pattern in each string."""
    return pc.count_substring_regex(strings, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_words(words: Words, width: int = REPEAT_WIDTH) -> np.ndarray:
    """Words of each text inside a run of ``width`` words that the text has twice or more."""
    texts = text_index(words)
    runs = window_hashes(hash_strings(words.dictionary)[words.codes], width)
    if not len(runs):
        return np.zeros(len(words.starts) - 1, dtype=np.int64)
    whole = np.flatnonzero(texts[: len(runs)] == texts[width - 1 :])
    keys = scramble(runs[whole] + texts[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words.codes) + 1, dtype=np.int64)
    edges[whole[again]] += 1
    np.subtract.at(edges, whole[again] + width, 1)
    covered = np.zeros(len(words.codes) + 1, dtype=np.int64)
    np.cumsum(np.cumsum(edges[:-1]) > 0, out=covered[1:])
    return covered[words.starts[1:]] - covered[words.starts[:-1]]


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines = coded(pc.split_pattern(pc.fill_null(texts, ""), "\n"))
    size = max(1, len(lines.dictionary))
    bare = pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy(zero_copy_only=False)
    filled = (bare > 0)[lines.codes]
    owner = text_index(lines)[filled]
    distinct = np.unique(owner * size + lines.codes[filled]) // size
    count = len(texts)
    return np.bincount(owner, minlength=count) - np.bincount(distinct, minlength=count)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol, repetition and character-class counts of each text."""
    words = words_of(texts)
    chars = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
    classes = {name: matches(words.dictionary, pattern) for name, pattern in CHARACTER_CLASSES.items()}
    classes["other"] = chars - sum(classes.values())
    return {
        "n_words": np.diff(words.starts),
        "word_chars": sum_by_text(words, chars),
        "n_symbols": sum_by_text(words, matches(words.dictionary, SYMBOLS)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words),
    } | {name: sum_by_text(words, count) for name, count in classes.items()} | {"words": words}


def common_word_counts(words: Words, listed: list[str]) -> np.ndarray:
    """How often each text has each of the ``listed`` words: a matrix by text and listed word.

    Letter case and outer punctuation do not count.
    """
    plain = pc.utf8_lower(pc.utf8_trim(words.dictionary, characters=".,;:!?'\"()"))
    place = pc.fill_null(pc.index_in(plain, pa.array(listed)), len(listed)).to_numpy(zero_copy_only=False)
    key = text_index(words) * (len(listed) + 1) + place[words.codes]
    size = (len(words.starts) - 1) * (len(listed) + 1)
    return np.bincount(key, minlength=size).reshape(-1, len(listed) + 1)[:, :-1]
