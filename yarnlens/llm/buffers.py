"""Array views of text columns: bytes, words and lines of a whole Arrow batch at once.

The helpers work on the UTF-8 buffer behind an Arrow string column, so a batch
of documents is scanned by a few numpy passes and no string object is made per
word.  Words are maximal runs of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; they never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are taken from a batch in slices of about this many bytes, which bounds the arrays of one pass.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
#: The two largest primes below 2 to the power of 31, and for each a base and a value for every byte.
_PRIMES = (2147483647, 2147483629)
_BASES, _CODES = (np.random.default_rng(7).integers(1 << 20, min(_PRIMES), (2, n), dtype=np.uint64) for n in (1, 256))
_BASES = [int(x) for x in _BASES[:, 0]]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of ``text`` (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after another, and each row's bounds (rows + 1); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside``, cut where a row begins."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.ones(len(inside), bool)
    fresh[1:] = ~inside[:-1]
    first = bounds[:-1]
    fresh[first[first < len(inside)]] = True
    starts = np.flatnonzero(fresh & inside)
    last = np.ones(len(inside), bool)
    last[:-1] = ~inside[1:]
    ends = bounds[1:]
    last[ends[ends > 0] - 1] = True
    return starts, np.flatnonzero(last & inside) + 1


def counted(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two neighbouring bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalizer of the xor-multiply kind)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int, prime: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base`` modulo ``prime``."""
    out = np.ones(n + 1, np.uint64)
    done = 1
    while done <= n:
        more = min(done, n + 1 - done)
        out[done: done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


_steps: list[tuple[np.ndarray, np.ndarray]] = []


def _steps_to(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each prime the powers of its base and of the base's inverse, kept for the next call."""
    if not _steps or len(_steps[0][0]) <= n:
        _steps[:] = [(_powers(n, base, prime), _powers(n, pow(base, -1, prime), prime)) for base, prime in zip(_BASES, _PRIMES)]
    return _steps


class SpanHashes:
    """62-bit hashes of any spans of bytes (or of 64-bit values), from prefix sums modulo two primes.

    Sums modulo a power of two would be quicker, but some regular texts have equal ones.
    """

    def __init__(self, data: np.ndarray):
        self.sums, self.steps = [], _steps_to(len(data))
        for (powers, _), prime, codes in zip(self.steps, _PRIMES, _CODES):
            values = data % np.uint64(prime) if data.dtype == np.uint64 else codes[data]
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values * powers[: len(data)] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans of bytes get equal values, wherever they stand."""
        high, low = ((sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime)
                     for sums, (_, inverse), prime in zip(self.sums, self.steps, _PRIMES))
        return mixed(high << np.uint64(31) | low)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of short spans of bytes, taken eight bytes at a step, which is far quicker than :class:`SpanHashes`."""
    size = ends - starts
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    out, left, done = size.astype(np.uint64), np.flatnonzero((size > 0) & (size <= 1024)), 0
    while len(left):
        unused = np.uint64(64) - np.minimum(size[left] - done, 8).astype(np.uint64) * np.uint64(8)
        out[left] = mixed(out[left] * np.uint64(_BASE) + (eight[starts[left] + done] << unused))
        done += 8
        left = left[size[left] > done]
    if len(long := np.flatnonzero(size > 1024)):
        out[long] = SpanHashes(data).of(starts[long], ends[long])
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row, from the words' hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i: i + n]
    return mixed(out)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeats_of_earlier(keys: np.ndarray) -> np.ndarray:
    """Which values stand somewhere before in the same array."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Starts, ends and row numbers of all ``\n``-split lines; an empty row has one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([bounds[1:], breaks]))
    each = np.searchsorted(breaks, bounds[1:]) - np.searchsorted(breaks, bounds[:-1]) + 1
    return starts, ends, np.repeat(np.arange(len(bounds) - 1), each)
