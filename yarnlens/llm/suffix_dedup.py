"""Remove long passages that occur in an earlier document, found by suffix arrays.

Every string of ``length`` bytes has an anchor: the short substring in it with the
smallest hash.  Equal strings have equal anchors, so only anchors that occur in
several documents matter, and only the text around those travels, keyed by anchor.
Each task sorts the suffixes of what it gets, in two stages: only suffixes smaller
than their successors are sorted directly; the others follow by a scan of the buckets
in order, as a suffix is its first byte and its successor.  Neighbours in the order
with a common prefix of ``length`` bytes are repeats, and all but those in the first
document are removed.

Rows of an anchor arrive by document id, so a passage that very many documents share is
read as a stream, of which one copy of each different text is remembered.  Of equal texts
the first and one of a later document are sorted; the others fare as the later one does.
Texts travel once: both joins read the same shuffle by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yarnlens.llm import buffers as b
from yarnlens.llm.bpe import spread
from yarnlens.session import shared_dir

#: Bytes of an anchor.
ANCHOR = 16
#: Bytes whose suffixes are sorted at once.
BLOCK = 1 << 20
_PLACE_BITS = np.uint64(30)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, row, and first and last start (in its text) of each run of strings with one anchor."""
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = b.SpanHashes(data).of(at, at + ANCHOR)
    least = _sliding_least(hashes >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64), length - ANCHOR + 1)
    place = (least & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    whole = np.arange(n) + length <= bounds[1:][row]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
    starts = np.flatnonzero(new & whole)
    end = np.ones(n, bool)
    end[:-1] = new[1:] | ~whole[1:]
    ends = np.flatnonzero(end & whole)
    return hashes[place[starts]], row[starts], starts - bounds[row[starts]], ends - bounds[row[starts]]


def words_at(data: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    return np.ndarray(len(data) + length, ">u8", padded, strides=(1,)).astype(np.uint64)


def sorted_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """All suffixes in the order of their first ``length`` bytes, by two-stage sorting."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    at = np.repeat(change, np.diff(change, prepend=-1))  # the end of the run of equal bytes
    smaller = np.zeros(n, bool)
    inner = at < n - 1
    smaller[inner] = data[at[inner]] < data[at[inner] + 1]
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    direct = direct[np.argsort(np.ndarray(n, f"S{length}", padded, strides=(1,))[direct])]
    cuts = np.searchsorted(data[direct], np.arange(257))

    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[data[-1]].append(np.array([n - 1]))  # the last suffix is larger than the empty one
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Queue the predecessors that are larger than their successor; those in the same bucket come back."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        order = np.argsort(data[before], kind="stable")
        before = before[order]
        edges = np.flatnonzero(np.diff(data[before])) + 1
        same = before[:0]
        for part in np.split(before, edges) if len(before) else ():
            if data[part[0]] == byte:
                same = part
            else:
                queues[data[part[0]]].append(part)
        return same

    for byte in range(256):
        wave = np.concatenate(queues[byte]) if queues[byte] else np.zeros(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        own = direct[cuts[byte]: cuts[byte + 1]]
        if len(own):
            out.append(own)
            induce(own, byte)
    return np.concatenate(out)


def repeats(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Places in ``data`` where a string of ``length`` bytes starts that also stands in a text with a smaller document id."""
    word = words_at(data, length)
    order = sorted_suffixes(data, length)
    row = np.searchsorted(bounds, order, "right") - 1
    inside = order + length <= bounds[row + 1]
    order, row = order[inside], row[inside]
    if len(order) < 2:
        return order[:0]
    same = np.ones(len(order) - 1, bool)
    for i in (*range(0, length - 8, 8), length - 8):  # common prefixes of neighbours
        part = word[order + i]
        same &= part[1:] == part[:-1]
    groups = np.concatenate([[0], np.flatnonzero(~same) + 1])
    first = np.minimum.reduceat(docs[row], groups)
    return np.sort(order[docs[row] > np.repeat(first, np.diff(np.append(groups, len(order))))])


def later_copies(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Rows whose text a smaller document id has, but for the first such row of each text."""
    _, text = np.unique(b.SpanHashes(data).of(bounds[:-1], bounds[1:]), return_inverse=True)
    low = np.full(text.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, text, docs)
    later = np.flatnonzero(docs > low[text])
    return np.delete(later, np.unique(text[later], return_index=True)[1])


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text", b.SLICE_BYTES // 4):
                key, row, first, last = anchors(*b.text_bytes(part.column("text")), length)
                span = first << 16 | np.minimum(last - first, 0xFFFF)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(span)],
                                                 ["key", "doc_id", "span"])

    return docs.select("doc_id", "text").mapInArrow(find, "key long, doc_id long, span long")


def _snippets(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The text of every run of strings whose anchor several documents have."""
    spans = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text", b.SLICE_BYTES // 2):
                data, bounds = b.text_bytes(part.column("text"))
                keys, spans = part.column("keys"), part.column("spans").flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(part.num_rows), keys.value_lengths().to_numpy(zero_copy_only=False))
                start, size = spans >> 16, (spans & 0xFFFF) + length
                good = start + size <= np.diff(bounds)[row]  # rows that share an id may differ in length
                row, start, size = row[good], start[good], size[good]
                ends = np.concatenate([[0], np.cumsum(size)])
                text = data[spread(bounds[row] + start, size)]
                pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([
                    keys.flatten().filter(pa.array(good)), *(part.column(x).take(pa.array(row)) for x in ("doc_id", "stamp")),
                    pa.array(start), pieces], ["key", "doc_id", "stamp", "start", "piece"])

    return docs.join(spans, "doc_id").mapInArrow(cut, "key long, doc_id long, stamp long, start long, piece binary")


def _repeated_runs(snippets: DataFrame, length: int) -> DataFrame:
    """``doc_id, stamp, start, end`` of bytes that repeat an earlier document."""
    names = ["key", "doc_id", "stamp", "start", "piece"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # distinct pieces of the anchor at the end of the last block
        for batch in batches:
            for part in b.slices(batch, "piece", BLOCK):
                known = 0 if held is None else len(held)
                table = pa.Table.from_batches([part.select(names)])
                table = table if held is None else pa.concat_tables([held, table])
                table = table.combine_chunks()
                data, bounds = b.text_bytes(table.column("piece").combine_chunks())
                docs, start = (table.column(x).to_numpy() for x in ("doc_id", "start"))
                size = np.diff(bounds)
                copies = later_copies(data, bounds, docs)
                rows = np.delete(np.arange(len(size)), copies)
                edges = np.concatenate([[0], np.cumsum(size[rows])])
                places = repeats(data[spread(bounds[rows], size[rows])], edges, docs[rows], length)
                row = np.searchsorted(edges, places, "right") - 1
                new = np.ones(len(places), bool)
                new[1:] = (np.diff(places) != 1) | (np.diff(row) != 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(places)) - 1
                shift = start[rows[row[first]]] - edges[row[first]]
                own = np.concatenate([rows[row[first]], copies])
                low = np.concatenate([places[first] + shift, start[copies]])
                high = np.concatenate([places[last] + shift + length, start[copies] + size[copies]])
                fresh = own >= known
                yield pa.RecordBatch.from_arrays([
                    *(table.column(x).combine_chunks().take(pa.array(own[fresh])) for x in ("doc_id", "stamp")),
                    pa.array(low[fresh]), pa.array(high[fresh])], ["doc_id", "stamp", "start", "end"])
                keys = table.column("key").to_numpy()
                tail = np.flatnonzero(keys == keys[-1])
                hashes = b.SpanHashes(data).of(bounds[tail], bounds[tail + 1])
                held = table.take(pa.array(tail[np.sort(np.unique(hashes, return_index=True)[1])]))

    return snippets.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        search, "doc_id long, stamp long, start long, end long")


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text less what an earlier document has.

    A byte goes if a string of ``length`` bytes covers it that also starts in a document
    with a smaller id.  ``kept`` are the remaining UTF-8 bytes, ``n_spans`` the number of
    removed stretches.  Null texts count as empty.  Rows without an id stay whole and
    remove nothing, nor do rows that share an id remove anything from each other.  Other
    columns are ignored, whatever their names.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    own = own.withColumn("stamp", F.xxhash64("text"))
    named = own.where("doc_id is not null")
    placed = named.repartition("doc_id")
    within = Window.partitionBy("key")
    shared = _anchor_rows(named, length).withColumns({"low": F.min("doc_id").over(within), "high": F.max("doc_id").over(within)})
    found = _repeated_runs(_snippets(placed, shared.where("low < high").select("key", "doc_id", "span"), length), length)
    gone = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "stamp"))).alias("runs"))
    own_runs = F.filter("runs", lambda run: run["stamp"] == F.col("stamp")).alias("runs")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                kept, at, spans = [], 0, 0
                for run in runs or ():
                    if run["start"] > at or not spans:
                        kept.append(text[at: run["start"]])
                        spans += 1
                    at = max(at, run["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, kept))
            columns = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, (pa.int64(),) * 3 + (pa.binary(),))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = placed.join(gone, "doc_id", "left").select("doc_id", "text", own_runs).mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.unionAll(own.where("doc_id is null").select("doc_id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"),
                                         F.encode("text", "UTF-8")))
