"""Toxicity scores from bags of subwords.

Every word gives itself and its character n-grams, hashed to buckets with one
small vector each.  A text is the average of its subwords' vectors, and a softmax over
two classes sits on top.  Vectors
and softmax are trained jointly, in numpy, on a bounded sample of labelled rows.
A misspelt word still shares most n-grams with the words seen in training.

As the model is linear above the average, each bucket's vector and the softmax
fold into one number per bucket, so scoring whole texts is a table lookup per
n-gram.  Only that table (a fixed size) travels to the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yarnlens.llm import buffers as b

#: Lengths of the character n-grams, word edges included.
SIZES = (3, 4, 5)
#: Hash buckets, as a power of two.
BUCKET_BITS = 16
#: Width of the subword vectors.
WIDTH = 8
#: Texts are scored in slices of about this many bytes; each byte takes some hundred bytes of arrays meanwhile.
SLICE_BYTES = 1 << 18

_WORD = np.zeros(256, np.uint8)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_WORD[0x41:0x5B] = range(0x61, 0x7B)


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket adds to the score of a text (before the average), and the constant part."""

    pull: np.ndarray
    bias: float


def subwords(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each subword length: the bucket at every place, whether a subword begins there, and the texts' bounds.

    Letters and digits make words, in lower case; anything else is an edge, as are both ends of a text.
    """
    rows = len(bounds) - 1
    sizes = np.diff(bounds)
    edges = bounds + np.arange(rows + 1)
    spaced = np.zeros(len(data) + rows + 1 + max(SIZES), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(rows), sizes) + 1] = _WORD[data]
    n = len(data) + rows + 1
    inside = spaced > 0
    codes = spaced.astype(np.uint32) + np.uint32(1)
    value = codes[:n] * np.uint32(0x9E3779B1)
    free = np.ones(n, bool)
    for size in range(2, max(SIZES) + 1):
        if size > 2:
            free = free & inside[size - 2: size - 2 + n]
        value = (value ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B) + codes[size - 1: size - 1 + n]
        if size in SIZES:
            yield _bucket(value, size), free, edges
    starts, ends = b.runs(inside[:n], np.array([0, n]))
    whole = np.zeros(n, np.uint64)
    whole[starts] = b.SpanHashes(spaced[:n]).of(starts, ends)
    first = np.zeros(n, bool)
    first[starts] = True
    yield (whole >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first, edges


def _bucket(value: np.ndarray, size: int) -> np.ndarray:
    value = (value ^ value >> np.uint32(13)) * np.uint32(0xC2B2AE35 + 2 * size)
    return (value >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text with their counts: row numbers (in order), buckets and counts."""
    found = []
    for bucket, here, edges in subwords(*b.text_bytes(texts)):
        row = np.repeat(np.arange(len(texts)), np.diff(edges))
        found.append((row << BUCKET_BITS | bucket[: len(row)])[here[: len(row)]])
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return ((keys >> BUCKET_BITS).astype(np.int32), (keys & (1 << BUCKET_BITS) - 1).astype(np.int32),
            counts.astype(np.float32))


def fit(texts: list[str], toxic: list[int], steps: int = 120, batch: int = 128, rate: float = 0.03,
        gain: float = 300.0, shrink: float = 0.03, least_texts: int = 15,
        clean_weight: float = 2.0, seed: int = 5) -> ToxicityModel:
    """Train vectors and softmax together in about ``steps`` mini-batches (Adam); the same input gives the same model.

    Averages are scaled by ``gain``, as a few words decide among many.  After every
    step each vector is shortened by ``shrink``, so subwords that tell nothing
    vanish; both this and the rate fall to zero.  Subwords in fewer than
    ``least_texts`` texts have no vector.  A fifth of the texts is left out of the
    training and sets the constant part: where it is split best, a clean text
    weighing ``clean_weight``, since samples hold more toxic texts than the corpus.
    Without a text of either class the score is constant.
    """
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    buckets = 1 << BUCKET_BITS
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(buckets, np.float32), float(np.log(share / (1 - share))))
    first, cols, value, live = _shares(texts, min(least_texts, 1 + len(texts) // 50))
    value *= np.float32(gain)

    draw, y = np.random.default_rng(seed), np.array(toxic, np.float32)
    vectors = draw.normal(0, 0.1, (buckets, WIDTH)).astype(np.float32)
    softmax = draw.normal(0, 0.5, (WIDTH + 1, 2)).astype(np.float32)
    moments = [np.zeros_like(x) for x in (vectors, vectors, softmax, softmax)]
    mixed = draw.permutation(len(texts))
    used, spare = mixed[len(texts) // 5:], mixed[: len(texts) // 5]
    if len(set(y[spare].tolist())) < 2:
        used = spare = mixed
    step, epochs = 0, -(-steps * batch // len(used))
    steps = epochs * -(-len(used) // batch)
    for _ in range(epochs):
        order = draw.permutation(used)
        for at in range(0, len(order), batch):
            own = order[at: at + batch]
            size = first[own + 1] - first[own]
            cell = np.concatenate([np.arange(first[i], first[i + 1]) for i in own])
            col, val, row = cols[cell], value[cell], np.repeat(np.arange(len(own)), size)
            mean = np.ones((len(own), WIDTH + 1), np.float32)
            for k in range(WIDTH):
                mean[:, k] = np.bincount(row, vectors[col, k] * val, len(own))
            chance = mean @ softmax
            chance = np.exp(chance - chance.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            wrong = (chance - np.stack([1 - y[own], y[own]], 1)) / len(own)
            back = wrong @ softmax[:-1].T
            slope = np.stack([np.bincount(col, back[row, k] * val, buckets) for k in range(WIDTH)], 1)
            step, left = step + 1, 1 - step / steps
            for i, (x, g) in enumerate(((vectors, slope), (softmax, mean.T @ wrong))):
                m, v = moments[2 * i], moments[2 * i + 1]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                x -= rate * left * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            norm = np.sqrt((vectors * vectors).sum(1, keepdims=True))
            vectors *= np.maximum(0, 1 - shrink * left / np.maximum(norm, 1e-9))
    pull = vectors @ (softmax[:-1, 1] - softmax[:-1, 0])
    pull[~live] = 0
    score = np.zeros(len(texts))
    for i in range(len(texts)):
        own = slice(first[i], first[i + 1])
        score[i] = np.bincount(np.zeros(first[i + 1] - first[i], np.int64), pull[cols[own]] * value[own], 1)[0]
    return ToxicityModel((gain * pull).astype(np.float32), -_best_split(score[spare], y[spare], clean_weight))


def _shares(texts: list[str], least_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's buckets with their shares of its subwords, text after text, and which buckets are in enough texts.

    Gives the texts' bounds, buckets and shares, and the mask of used buckets.  A few texts are
    worked on at a time and a bucket takes two bytes, so that training needs little memory.
    """
    parts, sizes, spread = [], [np.zeros(1, np.int64)], np.zeros(1 << BUCKET_BITS, np.int64)
    for i in range(0, len(texts), 64):
        rows, cols, value = bags(pa.array(texts[i: i + 64], pa.string()))
        value = value / np.maximum(np.bincount(rows, value, 64), 1).astype(np.float32)[rows]
        spread += np.bincount(cols, minlength=len(spread))
        parts.append((np.bincount(rows, minlength=len(texts[i: i + 64])), cols.astype(np.uint16), value))
    live = spread >= least_texts
    total = int(spread[live].sum())
    all_cols, all_value, at = np.empty(total, np.uint16), np.empty(total, np.float32), 0
    for i, (size, cols, value) in enumerate(parts):
        used = live[cols]
        rows = np.repeat(np.arange(len(size)), size)[used]
        sizes.append(np.bincount(rows, minlength=len(size)))
        all_cols[at: at + len(rows)], all_value[at: at + len(rows)] = cols[used], value[used]
        at, parts[i] = at + len(rows), None
    return np.cumsum(np.concatenate(sizes)), all_cols, all_value, live


def _best_split(score: np.ndarray, toxic: np.ndarray, clean_weight: float) -> float:
    """The threshold with the least errors, in the middle of the gap if several are as good."""
    order = np.argsort(score)
    score, toxic = score[order], toxic[order]
    errors = np.cumsum(toxic - clean_weight * (1 - toxic))[:-1]  # with the first 1, 2, ... called clean
    errors[score[1:] == score[:-1]] = np.inf
    at = int(np.argmin(errors))
    return float(score[at: at + 2].mean())


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The chance that each text is toxic; a text without words gets the model's constant part."""
    pull, count = np.zeros(len(texts)), np.zeros(len(texts))
    for bucket, here, edges in subwords(*b.text_bytes(texts)):
        at = np.flatnonzero(here)
        sums = np.concatenate([[0.0], np.cumsum(model.pull[bucket[at]], dtype=np.float64)])
        cut = np.searchsorted(at, edges)
        pull += np.diff(sums[cut])
        count += np.diff(cut)
    return 1 / (1 + np.exp(-np.clip(pull / np.maximum(count, 1) + model.bias, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = 1500,
          longest: int = 100_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents.

    The sample holds up to ``per_class`` toxic and twice as many other documents (a thousand at least), in
    the order of a hash of their ids, so it doesn't depend on how the tables are
    stored; texts of more than ``longest`` characters are left out of it.
    ``usable`` is a condition on ``doc_id`` that training rows must meet.  Labels
    that are null or without a text are skipped.
    """
    own = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    own = own.where("doc_id is not null and label is not null")
    own = own if usable is None else own.where(usable)
    drawn = None
    for is_toxic, most in ((True, per_class), (False, 2 * per_class)):
        part = own.where((F.col("label") != 0) == F.lit(is_toxic)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn = part if drawn is None else drawn.unionAll(part)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.where(F.char_length("text") <= longest)
    rows = texts.join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id").limit(3 * per_class).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id, r.text))
    toxic, clean = ([r.text for r in rows if (r.label != 0) == is_toxic] for is_toxic in (True, False))
    clean = clean[: max(2 * len(toxic), 1000)]
    return fit(toxic + clean, [1] * len(toxic) + [0] * len(clean))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every whole text, one row per input row.

    Null and empty texts get the score of a text without words.  Only id and text
    are read; other columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text", SLICE_BYTES):
                found = pa.array(scores(part.column("text"), shared.value))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all their columns unchanged, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
            for part in b.slices(named, str(at), SLICE_BYTES):
                kept = part.filter(pa.array(scores(part.column(at), shared.value) < threshold))
                yield pa.RecordBatch.from_arrays(kept.columns, batch.schema.names)

    return docs.mapInArrow(keep, docs.schema)
