"""Byte-level BPE with a vocabulary of ranks, encoded by a finite-state transducer.

A list of tokens is what merging by rank makes of a text exactly if this holds for
each two neighbours.  So a reader that goes byte by byte needs to know only the token before
and the bytes since.  Where the next bytes decide between several ways to cut, all of them
are kept, and the tokens they share are given out; as no token is endless, that happens after
a bounded look ahead.  Each set of open ways is one state.  States and the steps between
them are worked out when a text first needs them, and then only looked up.

Texts are encoded inside their tasks, nothing is shuffled, and the states and
pieces that a task remembers are bounded.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.llm.bpe import share_vocabulary
from yarnlens.llm.buffers import slices

#: How texts are cut into pieces: words, numbers, contractions, marks, white space.  It matches what the pattern published
#: with the vocabulary does, with the commonest pieces first and no way back into a finished run.
PIECES = r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: States, and pieces with their ids, that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Ids that are decoded at a time.
CHUNK = 1 << 14
#: Rows that are decoded together.
ROWS = 256

_NO_RANK = 1 << 62
_NONE = -1


class Transducer:
    """Reads bytes and writes token ids; ``ranks`` maps every token's bytes to its id.

    An open way is a tuple of token ids, the first of them already given out, and last the
    place in a tree of all tokens that the bytes since have led to.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._token = dict(zip(ranks.values(), ranks)) | {_NONE: b""}
        self._inside: dict[bytes, list[tuple[int, bytes, bytes]]] = {}
        self._below: dict[int, int] = {}  # place * 256 + byte -> place
        self._ids, self._inner = [_NONE], [True]
        for token, i in sorted(ranks.items()):
            place = 0
            for byte in token:
                self._inner[place] = True
                place = self._below.setdefault(place << 8 | byte, len(self._ids))
                if place == len(self._ids):
                    self._ids.append(_NONE)
                    self._inner.append(False)
            self._ids[place] = i
        self.pieces: dict[str, list[int]] = {}  # for callers that meet the same pieces again
        self._forget()

    def _forget(self) -> None:
        start = ((_NONE, 0),)
        self._number = {start: 0}
        self._ways = [start]
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}  # state * 256 + byte -> state, ids
        self._apart: dict[int, bool] = {}  # token before << 32 | token

    def _merges(self, token: bytes) -> list[tuple[int, bytes, bytes]]:
        """How merging goes inside a token: before each merge its rank, the first and the last part.

        The rule joins the neighbours of least rank, the first ones of several, as long as there are any.
        The last entry has no rank; its parts are the whole token, unless no merges lead to it.
        """
        if token not in self._inside:
            parts, told = [token[i: i + 1] for i in range(len(token))], []
            ranks = [self.ranks.get(token[i: i + 2], _NO_RANK) for i in range(len(token) - 1)]
            while (least := min(ranks, default=_NO_RANK)) < _NO_RANK:
                told.append((least, parts[0], parts[-1]))
                i = ranks.index(least)
                parts[i: i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                for j in (i - 1, i):
                    if 0 <= j < len(ranks):
                        ranks[j] = self.ranks.get(parts[j] + parts[j + 1], _NO_RANK)
            self._inside[token] = [*told, (_NO_RANK, parts[0], parts[-1])]
        return self._inside[token]

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves ``token`` whole and apart from the token ``before`` it (empty at the start).

        Both merge side by side, the lesser rank first; they stay apart if joining their
        parts at the border is never the next merge.
        """
        right = self._merges(token)
        if right[-1][1] != token:
            return False
        if not before:
            return True
        left, i, j = self._merges(before), 0, 0
        while True:
            (rank_left, _, end), (rank_right, begin, _) = left[i], right[j]
            across = self.ranks.get(end + begin, _NO_RANK)
            if across < rank_left and across <= rank_right and across < _NO_RANK:
                return False
            if rank_left == rank_right == _NO_RANK:
                return True
            if rank_left <= rank_right:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte and the ids that are certain by then."""
        ways, out, apart, below = [], [], self._apart, self._below.get
        for way in self._ways[state]:
            place = below(way[-1] << 8 | byte)
            if place is None:
                continue
            if (token := self._ids[place]) != _NONE:
                pair = way[-2] << 32 | token
                if pair not in apart:
                    apart[pair] = self._follows(self._token[way[-2]], self._token[token])
                if apart[pair]:
                    ways.append((*way[:-1], token, 0))
            if self._inner[place]:
                ways.append((*way[:-1], place))
        while min(map(len, ways)) > 2:
            following = {way[1] for way in ways}
            if len(following) > 1:  # what came before no longer matters
                ways = [(_NONE, *way[1:]) for way in ways]
                break
            out += following
            ways = [way[1:] for way in ways]
        out = tuple(out)
        key = tuple(ways)
        now = self._number.setdefault(key, len(self._ways))
        if now == len(self._ways):
            self._ways.append(key)
        self._steps[state << 8 | byte] = now, out
        return now, out

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of text; a piece that is a token stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self._ways) > REMEMBERED:
            self._forget()
        state, ids, known = 0, [], self._steps.get
        for byte in piece:
            state, out = known(state << 8 | byte) or self._step(state, byte)
            if out:
                ids += out
        return ids + [i for way in self._ways[state] if not way[-1] for i in way[1:-1]]


def decoded(tokens: list[bytes], ids: Iterable[np.ndarray]) -> Iterator[str]:
    """The text of a stream of id arrays, piece by piece.

    A character whose bytes lie in several tokens or arrays comes once it is complete; bytes
    that are not UTF-8 become replacement characters.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for some in ids:
        yield machine.decode(b"".join([tokens[i] for i in some.tolist()]))
    yield machine.decode(b"", final=True)


@lru_cache(2)
def _ranks(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(2)
def _transducer(name: str) -> Transducer:
    return Transducer(_ranks(name))


def encode_with_ranks(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every whole text with the rank file at ``ranks``, one row per input row.

    No special tokens are made.  Null counts as an empty text and has no ids.  Rows with equal or
    null ids are encoded each by itself; other columns are ignored.
    """
    name = share_vocabulary(docs, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, pieces = _transducer(name), regex.compile(PIECES, regex.V1).findall
        known = machine.pieces
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, parts = [0], []
            for text in batch.column("text"):
                ids = []
                for piece in pieces(text.as_py() or ""):
                    found = known.get(piece)
                    if found is None:
                        found = machine.encode(piece.encode())
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[piece] = found
                    ids += found
                bounds.append(bounds[-1] + len(ids))
                parts.append(np.array(ids, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(parts)))], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_with_ranks(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, text`` from what :func:`encode_with_ranks` returns; null ids decode to an empty text."""
    name = share_vocabulary(encoded, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ranks(name)
        tokens = [b""] * (1 + max(known.values()))
        for token, i in known.items():
            tokens[i] = token
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            texts = []
            for row in batch.column("ids"):
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                texts.append("".join(decoded(tokens, (ids[i: i + CHUNK] for i in range(0, len(ids), CHUNK)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
