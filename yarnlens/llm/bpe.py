"""Byte-pair encoding and decoding of document tables with a published vocabulary.

A text is first cut into pieces: words with their leading space, numbers,
punctuation, white space.  Each piece is then merged by the rank array method:
its part boundaries lie side by side with the rank of every adjacent pair; the
smallest rank is found by a scan, that boundary is deleted, and the ranks beside
it are looked up anew, until no pair is in the vocabulary.  Many pieces are
merged at once, one array row each.  Pieces too long for repeated scans take
their next pair from a heap instead, with the same result.

Pieces repeat often, so a task remembers what it has encoded, up to a bound.
Nothing is shuffled; memory is bounded by an Arrow batch and the remembered pieces.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.llm import buffers as b

#: Pieces of more bytes than this go through the heap.
LONG_PIECE = 64
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000

_NO_RANK = np.int32(2**31 - 1)
_WHITE, _LETTER, _DIGIT, _OTHER = range(4)
#: Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English contractions are pieces of their own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(1)
def _kinds() -> np.ndarray:
    """White space, letter, digit or other, for every code point."""
    out = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]): ord(run[0][-1]) + 1] = kind
    out[0xD800:0xE000] = _OTHER
    out[WHITE_SPACE] = _WHITE
    return out


def _kind_of_bytes(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    out = _kinds()[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data[lead[0]:], np.zeros(3, np.uint8)]).astype(np.uint32)
        at, first = lead - lead[0], data[lead]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = padded[at] & (0xFF >> (size + 1))
        for i in (1, 2, 3):
            code = np.where(size > i, code << 6 | padded[at + i] & 0x3F, code)
        kind = _kinds()[np.minimum(code, 0x10FFFF)]
        for i in range(4):
            more = size > i
            out[lead[more] + i] = kind[more]
    return out


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each piece begins in the bytes of texts that lie between ``bounds``.

    Runs of letters, digits or other marks take one space before them along.
    White space before a word is one piece up to its last character.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind = _kind_of_bytes(data)
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    begins |= edge
    run = np.flatnonzero(begins)
    white = (kind[run[:-1]] == _WHITE) & ~edge[run[1:]]
    after = run[1:][white]
    last = after - 1
    for _ in range(3):
        last -= (data[last] & 0xC0) == 0x80
    begins[last] = True
    begins[after[data[last] == 0x20]] = False

    quote = run[:-1][(data[run[:-1]] == 0x27) & (np.diff(run) == 1)]
    quote = quote[begins[quote] & ~edge[quote + 1]]
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for letters in CONTRACTIONS:
        hit = np.ones(len(quote), bool)
        for i, c in enumerate(letters.encode(), 1):
            hit &= (padded[quote + i] == c) & ~edge[np.minimum(quote + i, n)]
        begins[quote[hit] + 1] = False
        begins[quote[hit] + 1 + len(letters)] = True
    return np.flatnonzero(begins[:n])


def _byte_characters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in set(plain)]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``first, first + 1, ...`` (``count`` of them) of every item, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class _Remembered:
    """Token ids by the hash of their piece: an open-addressed table that whole arrays are looked up in."""

    def __init__(self, size: int):
        self.mask = (1 << (2 * size).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.item = np.full(self.mask + 1, -1, np.int32)
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The item of each key, or -1."""
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        found = self.item[slot]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.item[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slot[open_]] != keys[open_])]
        return found

    def add(self, keys: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        """New, distinct keys with their ids one after another."""
        item = np.arange(len(self.count), len(self.count) + len(keys), dtype=np.int32)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count, self.ids = np.concatenate([self.count, count]), np.concatenate([self.ids, ids])
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        while len(keys):
            free = self.item[slot] < 0
            self.item[slot[free]] = item[free]
            won = free & (self.item[slot] == item)
            self.keys[slot[won]] = keys[won]
            keys, item, slot = keys[~won], item[~won], (slot[~won] + 1) & self.mask


class Vocabulary:
    """Ranks, merges and token bytes of a byte-level tokenizer file (JSON)."""

    def __init__(self, content: bytes):
        told = json.loads(content)
        ids, as_byte = told["model"]["vocab"], _byte_characters()
        self.special = {x["content"].encode(): x["id"] for x in told.get("added_tokens", [])}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token
        self._of_byte = np.zeros(256, np.int64)
        for character, x in as_byte.items():
            self._of_byte[x] = ids[character]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        keys = np.array([ids[x] * self.size + ids[y] for x, y in pairs], np.int64)
        self._merged = np.array([ids[x + y] for x, y in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self._known = None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_RANK)

    def _merge_short(self, data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode short pieces together: one row of parts and one of adjacent ranks each; ids and their counts."""
        width, place = int(length.max()), np.arange(int(length.max()))
        parts = self._of_byte[data[np.minimum(starts[:, None] + place, len(data) - 1)]]
        ranks = np.full(parts.shape, _NO_RANK, np.int32)
        inner = place[1:] < length[:, None]
        ranks[:, :-1][inner] = self._rank(parts[:, :-1][inner], parts[:, 1:][inner])
        live, length = np.arange(len(parts)), length.copy()
        while len(live):
            old = ranks[live]
            at = old.argmin(1)
            best = old[np.arange(len(live)), at]
            going = best != _NO_RANK
            live, at, best, old = live[going], at[going], best[going], old[going]
            now, each = parts[live], np.arange(len(live))
            gone = place[:-1] > at[:, None]  # the boundary behind ``at`` goes, what follows moves up
            now[:, :-1] = np.where(gone, now[:, 1:], now[:, :-1])
            old[:, :-1] = np.where(gone, old[:, 1:], old[:, :-1])
            now[each, at] = self._merged[best]
            length[live] -= 1
            old[each, at] = _NO_RANK
            old[each, length[live] - 1] = _NO_RANK
            for left, fresh in ((at, at + 1 < length[live]), (at - 1, at > 0)):
                e, x = each[fresh], left[fresh]
                old[e, x] = self._rank(now[e, x], now[e, x + 1])
            parts[live], ranks[live] = now, old
        return parts[place < length[:, None]].astype(np.uint32), length

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """The same merges for one long piece, the next pair taken from a heap."""
        part = self._of_byte[piece].tolist()
        n = len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (r := self._rank_of.get(part[i] * self.size + part[after[i]])) is not None:
                heapq.heappush(heap, (r, i, part[i], part[after[i]]))

        heap: list[tuple[int, int, int, int]] = []
        for i in range(n):
            offer(i)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if part[i] != left or j >= n or part[j] != right:
                continue  # one of the two has been merged meanwhile
            part[i], part[j], after[i] = int(self._merged[r]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([x for x in part if x >= 0], np.uint32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, length: np.ndarray) -> None:
        """Encode pieces that aren't remembered yet, those of similar length together."""
        keys, at = np.unique(keys, return_index=True)
        starts, length = starts[at], length[at]
        for low, high in ((0, 4), (4, 8), (8, 12), (12, 16), (16, 32), (32, LONG_PIECE)):
            own = np.flatnonzero((length > low) & (length <= high))
            for i in range(0, len(own), 20_000):
                some = own[i: i + 20_000]
                ids, count = self._merge_short(data, starts[some], length[some])
                self._known.add(keys[some], count, ids)
        for i in np.flatnonzero(length > LONG_PIECE):
            ids = self._merge_long(data[starts[i]: starts[i] + length[i]])
            self._known.add(keys[i: i + 1], np.array([len(ids)]), ids)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts between ``bounds``, one after another, and each text's bounds in them.

        A special token that a text spells out becomes that token.
        """
        whole, cuts = data.tobytes() if self.special else b"", []
        for m in re.finditer(b"|".join(map(re.escape, self.special)), whole) if self.special else ():
            if np.searchsorted(bounds, m.start(), "right") == np.searchsorted(bounds, m.end(), "left"):
                cuts.append(m.span())
        spans = np.array(cuts, np.int64).reshape(-1, 2)
        starts = piece_starts(data, np.concatenate([bounds, spans.ravel()]))
        if len(spans):
            inside = np.searchsorted(spans[:, 0], starts, "left") - 1
            starts = starts[(inside < 0) | (starts >= spans[inside, 1])]
        ends = np.append(starts[1:], len(data))
        keys = b.SpanHashes(data).of(starts, ends)
        if self._known is None or len(self._known.count) > REMEMBERED:
            self._known = _Remembered(2 * REMEMBERED)
            for token, i in self.special.items():
                key = b.SpanHashes(np.frombuffer(token, np.uint8)).of(np.array([0]), np.array([len(token)]))
                self._known.add(key, np.array([1]), np.array([i], np.uint32))
        item = self._known.find(keys)
        new = item < 0
        if new.any():
            fresh = np.unique(keys[new])
            if len(fresh) + len(self._known.count) > 3 * REMEMBERED:  # one very long text full of new words
                self._known = _grown(self._known, len(fresh))
            self._learn(data, keys[new], starts[new], (ends - starts)[new])
            item[new] = self._known.find(keys[new])
        count = self._known.count[item]
        total = np.concatenate([[0], np.cumsum(count)])
        return self._known.ids[spread(self._known.first[item], count)], total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _grown(known: _Remembered, more: int) -> _Remembered:
    """A copy of ``known`` with room for ``more`` pieces."""
    out = _Remembered(len(known.count) + more)
    full = np.flatnonzero(known.item >= 0)
    full = full[np.argsort(known.item[full])]
    out.add(known.keys[full], known.count, known.ids)
    return out


@lru_cache(2)
def _loaded(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as file:
        return Vocabulary(file.read())


def share_vocabulary(docs: DataFrame, path: str) -> str:
    """Send the vocabulary file at ``path`` to every executor; the name under which tasks find it."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoded_slices(batches: Iterator[pa.RecordBatch], name: str,
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the token ids of their ``text`` column and each row's bounds in them."""
    vocabulary = _loaded(name)
    for batch in batches:
        for part in b.slices(batch, "text"):
            yield part, *vocabulary.encode(*b.text_bytes(part.column("text")))


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's ids as little-endian unsigned 32-bit integers in one binary value."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every whole text, ids packed as little-endian 32-bit integers, one row per input row.

    Null counts as an empty text and has no ids.  Rows with equal or null ids are
    encoded each by itself; other columns are ignored, whatever their names.
    """
    name = share_vocabulary(docs, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, bounds in encoded_slices(batches, name):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed(ids, bounds)], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` from what :func:`encode_documents` returns; null ids decode to an empty text."""
    name = share_vocabulary(encoded, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(name)
        for batch in batches:
            for part in b.slices(batch, "ids"):
                texts = [vocabulary.decode(np.frombuffer(x or b"", "<u4")) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
