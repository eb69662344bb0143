"""Line-first cleaning: drop the lines that fail a rule, then the documents that lost too much text.

Each line is judged by itself:

* *punctuation*: more than one loose mark (``# * $ % & < > !``) for every two
  words, or a fragment of fewer than ten words without a closing mark;
* *navigation*: menu separators (``|``, ``>``) between every few words;
* *boilerplate*: a stock phrase of web pages, a line seen before in the same
  document, or the same word over and over.

A document is kept if the lines that pass hold at least half of its word
characters.  Documents also get the usual whole-text counts (words, symbols,
repeated lines and repeated eight-word windows), and fail on too few words or
too many repeated ones whatever their lines look like.

All counts come from a few array passes over the bytes of an Arrow batch; no
row leaves its task, so there is no shuffle and memory is bounded by a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.llm import buffers as b

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Phrases that mark a line of a page's frame rather than its content.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "terms of service", "terms of use", "sign up for our newsletter",
)

#: Marks that may close a line.
CLOSING = (".", "!", "?", '"', "'", ")", ":", ";", "…", "”", "’", "»", "。", "！", "？")

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_lines long, n_removed_lines long, kept_chars long")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the defaults suit web text."""

    marks_per_word: float = 0.5
    fragment_words: int = 10
    separators_per_word: float = 0.25
    same_word_share: float = 0.5
    least_kept_share: float = 0.5


def _any_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table[data]


def _closed(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position closes a sentence."""
    padded = np.concatenate([np.zeros(3, np.uint32), data])
    last = [padded[ends + 3 - i] for i in (1, 2, 3)]
    out = np.zeros(len(ends), bool)
    for mark in CLOSING:
        hit = np.ones(len(ends), bool)
        for got, code in zip(last, reversed(mark.encode())):
            hit &= got == code
        out |= hit
    return out


def failed_lines(data: np.ndarray, bounds: np.ndarray, texts: pa.Array, rules: LineRules,
                 words: tuple[np.ndarray, np.ndarray], hashes: b.SpanHashes,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line starts, ends and rows, and which lines fail a rule; lines without a word never do."""
    starts, ends, rows = b.lines(data, bounds)
    word_starts, word_ends = words
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    n = after - first
    has = n > 0
    per_line = lambda flags: (total := np.concatenate([[0], np.cumsum(flags)]))[ends] - total[starts]
    failed = per_line(_any_of(data, "#*$%&<>!")) > rules.marks_per_word * n
    closing = np.zeros(len(starts), np.int64)
    closing[has] = word_ends[after[has] - 1]
    failed |= (n < rules.fragment_words) & ~_closed(data, closing)
    separators = per_line(_any_of(data, "|>"))
    failed |= (separators >= 2) & (separators >= rules.separators_per_word * n)
    values = hashes.of(word_starts, word_ends)
    again = np.zeros(len(values) + 1, np.int64)
    again[2:] = np.cumsum(values[1:] == values[:-1])
    failed |= (n >= 4) & (again[after] - again[np.minimum(first + 1, after)] >= rules.same_word_share * n)
    seen = np.zeros(len(starts), bool)
    seen[has] = b.repeats_of_earlier(hashes.of(starts[has], ends[has]) ^ b.mixed(rows[has].astype(np.uint64)))
    failed |= seen
    phrase = pc.match_substring_regex(pc.fill_null(texts, ""), "|".join(BOILERPLATE), ignore_case=True)
    for row in np.flatnonzero(phrase.to_numpy(zero_copy_only=False)):
        for i in np.flatnonzero(rows == row):
            line = data[starts[i]: ends[i]].tobytes().lower()
            failed[i] |= any(p.encode() in line for p in BOILERPLATE)
    return starts, ends, rows, failed & has, seen


def _measured(batch: pa.RecordBatch, rules: LineRules) -> pa.RecordBatch:
    data, bounds = b.text_bytes(batch.column("text"))
    spaces = b.SPACE[data]
    starts, ends = words = b.runs(~spaces, bounds)
    hashes = b.SpanHashes(data)
    per_doc = np.searchsorted(starts, bounds)
    n_words = np.diff(per_doc)
    characters = ~spaces & ((data & 0xC0) != 0x80)
    word_chars = b.counted(characters, bounds)

    windows = b.window_hashes(hashes.of(starts, ends), 8)
    doc_of = np.repeat(np.arange(len(n_words)), n_words)
    whole = doc_of[7:] == doc_of[: len(windows)]
    twice = np.zeros(len(windows), bool)
    twice[whole] = b.repeated(windows[whole] ^ b.mixed(doc_of[: len(windows)][whole].astype(np.uint64)))
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[: len(twice)] += twice
    edges[8: 8 + len(twice)] -= twice
    covered = np.cumsum(edges)[:-1] > 0
    n_repeat = b.counted(covered, per_doc)

    line_starts, line_ends, rows, failed, seen = failed_lines(data, bounds, batch.column("text"), rules, words, hashes)
    total = np.concatenate([[0], np.cumsum(characters)])
    kept_chars = word_chars - np.bincount(rows[failed], (total[line_ends] - total[line_starts])[failed],
                                          len(n_words)).astype(np.int64)
    base_failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    columns = {
        "doc_id": batch.column("doc_id"), "n_words": n_words, "word_chars": word_chars,
        "n_symbols": b.counted(_any_of(data, SYMBOLS), bounds),
        "n_dup_lines": np.bincount(rows[seen], minlength=len(n_words)), "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & (kept_chars >= rules.least_kept_share * word_chars),
        "n_lines": np.bincount(rows, minlength=len(n_words)),
        "n_removed_lines": np.bincount(rows[failed], minlength=len(n_words)), "kept_chars": kept_chars,
    }
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def line_first_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rules: LineRules = LineRules()) -> DataFrame:
    """Whole-text counts and the verdict of the line rules, one row per input row.

    Null and empty texts have no words and are not kept.  Repeated rows are
    judged each by itself, and a null id stays null.  Other columns of ``docs``
    are ignored, whatever their names.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text"):
                yield _measured(part, rules)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        measure, _SCHEMA)
