"""Pack tokenized documents into training windows with hardly any padding and few cuts.

Whole windows are cut off each document first.  What is left of it, its tail, is
shorter than a window.  Combinations of two or three tail lengths that fill a
window exactly are enumerated, and non-negative least squares finds how often to
use each so that the counts of all lengths come out.  The counts are rounded down;
the few tails left over are packed greedily, cut where a window ends.

Every task packs what it reads, some ten million tokens at a time, so nothing is
shuffled, memory is bounded, and at most one window per such block is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.llm import bpe

#: Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 8 << 20

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fillings(counts: np.ndarray, window: int, most: int = 6000) -> np.ndarray:
    """Triples of present lengths that add up to ``window``; a pair has 0 as its first length.

    All pairs, and of the triples those with the most frequent first length, up to ``most``.
    """
    present = np.flatnonzero(counts)
    found = [np.stack([np.zeros_like(half), half, window - half], 1)
             for half in [present[(2 * present <= window) & (counts[window - present] > 0)]]]
    room = most - len(found[0])
    for first in present[np.argsort(-counts[present], kind="stable")]:
        second = present[2 * present <= window - first]
        second = second[counts[window - first - second] > 0]
        found.append(np.stack([np.full_like(second, first), second, window - first - second], 1)[:max(0, room)])
        room -= len(found[-1])
        if room <= 0:
            break
    return np.unique(np.sort(np.concatenate(found), 1), axis=0)


def repeat_counts(columns: np.ndarray, counts: np.ndarray, sweeps: int = 6) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the counts, by coordinate descent."""
    left = counts.astype(float).tolist()
    left[0] = 0.0
    times = [0.0] * len(columns)
    items = []
    for row in columns.tolist():
        own = [x for x in row if x]
        items.append([(x, own.count(x)) for x in set(own)])
    norms = [sum(n * n for _, n in own) for own in items]
    for _ in range(sweeps):
        for i, own in enumerate(items):
            old = times[i]
            new = max(0.0, old + sum(n * left[x] for x, n in own) / norms[i])
            if new != old:
                times[i] = new
                for x, n in own:
                    left[x] -= n * (new - old)
    return np.array(times)


def arrange(tails: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where each tail starts in a row of windows, and the number of windows.

    A tail that a window's end cuts goes on in the next window.  The first array
    numbers the tails as they are placed, the second has their places.
    """
    order = np.argsort(tails, kind="stable")
    counts = np.bincount(tails, minlength=window)
    free = (np.cumsum(counts) - counts).tolist()  # the next unused tail of each length, in ``order``
    end = np.cumsum(counts).tolist()
    columns = fillings(counts, window)
    times = repeat_counts(columns, counts)
    chosen: list[int] = []
    for i in np.argsort(-times, kind="stable").tolist():
        if times[i] < 1:
            break
        own = [x for x in columns[i].tolist() if x]
        for _ in range(int(times[i])):
            if any(end[x] - free[x] < own.count(x) for x in own):
                break
            for x in own:
                chosen.append(free[x])
                free[x] += 1
    rest = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, z) for a, z in zip(free, end) if a < z)])
    placed = order[np.concatenate([np.array(chosen, np.int64), _greedy(tails[order], rest[::-1], window)])]
    ends = np.cumsum(tails[placed])
    return placed, ends - tails[placed], -(-int(ends[-1]) // window) if len(ends) else 0


def _greedy(sizes: np.ndarray, rest: np.ndarray, window: int) -> np.ndarray:
    """Order tails, given longest first, so that each window takes the longest that still fit; a gap cuts the next."""
    stacks: dict[int, list[int]] = {}
    for i in rest[::-1].tolist():
        stacks.setdefault(int(sizes[i]), []).append(i)
    lengths = np.zeros(window, bool)
    lengths[list(stacks)] = True
    out, room = [], window
    for _ in range(len(rest)):
        fitting = np.flatnonzero(lengths[: room + 1])
        size = int(fitting[-1] if len(fitting) else np.flatnonzero(lengths)[0])
        out.append(stacks[size].pop())
        lengths[size] = bool(stacks[size])
        room = (room - size) % window or window
    return np.array(out, np.int64)


def pack_block(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents with ``lengths`` tokens: document, start, length, sequence and offset of each."""
    whole, tails = lengths // window, lengths % window
    docs = [np.repeat(np.arange(len(lengths)), whole)]
    starts = [bpe.spread(np.zeros_like(whole), whole) * window]
    sizes, sequences, offsets = [np.full(len(docs[0]), window)], [np.arange(len(docs[0]))], [np.zeros(len(docs[0]), int)]
    short = np.flatnonzero(tails)
    placed, at, _ = arrange(tails[short], window)
    doc, size = short[placed], tails[short][placed]
    first = np.minimum(size, window - at % window)
    for part, begin, length in ((at, 0, first), (at + first, first, size - first)):
        some = length > 0
        docs.append(doc[some])
        starts.append((whole[doc] * window + begin)[some])
        sizes.append(length[some])
        sequences.append(len(docs[0]) + (part // window)[some])
        offsets.append((part % window)[some])
    return tuple(map(np.concatenate, (docs, starts, sizes, sequences, offsets)))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token ids of all documents in sequences of ``window`` tokens, one row per piece of a document.

    Each document ends with ``end_id``; null counts as an empty text, which is that
    id alone.  ``ids`` holds a piece's tokens as little-endian unsigned 32-bit
    integers, ``start`` its place in the document, ``offset`` its place in the
    sequence.  Rows with equal or null ids are packed each by itself; other columns
    are ignored, whatever their names.  Sequence ids are unique but have gaps.
    """
    name = bpe.share_vocabulary(docs, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held, tokens = [], 0
        for part, ids, bounds in bpe.encoded_slices(batches, name):
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            held.append((part.column("doc_id"), ids, np.diff(bounds) + 1))
            tokens += len(ids)
            if tokens >= BLOCK_TOKENS:
                block, sequence = _pieces(held, window, sequence)
                yield from block
                held, tokens = [], 0
        if held:
            yield from _pieces(held, window, sequence)[0]

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        pack, _SCHEMA)


def _pieces(held: list[tuple], window: int, sequence: int) -> tuple[Iterator[pa.RecordBatch], int]:
    """The packed rows of gathered documents, in batches, and the next free sequence number."""
    names = pa.chunked_array([x[0] for x in held]).combine_chunks()
    ids, lengths = (np.concatenate([x[i] for x in held]) for i in (1, 2))
    doc, start, size, own, offset = pack_block(lengths, window)
    begins = (np.cumsum(lengths) - lengths)[doc] + start

    def batches(each: int = 4096) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(doc), each):
            part = slice(i, i + each)
            bounds = np.concatenate([[0], np.cumsum(size[part])])
            columns = [names.take(pa.array(doc[part])), pa.array(start[part]), pa.array(size[part]),
                       bpe.packed(ids[bpe.spread(begins[part], size[part])], bounds), pa.array(lengths[doc[part]]),
                       pa.array(sequence + own[part]), pa.array(offset[part])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return batches(), sequence + int(own.max(initial=-1)) + 1
