"""Periodic runs of words: stretches that repeat a phrase at least twice in a row.

A word inside a run occurs there again one period away, so a word that is
alone in its segment of the text lies in no run and splits the segment in two.
Counts are then taken anew in the parts, until nothing splits any more, which leaves
little of ordinary prose.  What survives is scanned lag by lag.  A run of period p repeats
its word p places on for p places in a row, one of which is a multiple of p, so for each lag
only every p-th word is looked at; where it recurs, the stretch is measured out.

Texts are handled one by one inside their tasks and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest stretch that counts as a run, in words.
SHORTEST = 12
#: Places looked at together, which bounds the arrays of very long texts.
PLACES = 1 << 20


def surviving(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Which words may lie in a run: those left when segments are split at words that occur once in them.

    A round that removes little is the last one, as scanning the rest is then cheaper than splitting it.
    """
    place = np.arange(len(words))
    segment = np.zeros(len(words), np.int64)
    while len(place):
        key = segment * (int(words.max()) + 1) + words[place]
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(place), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        stays = place[again]
        begins = np.ones(len(stays), bool)
        begins[1:] = (np.diff(stays) > 1) | (np.diff(segment[again]) > 0)
        segment = np.cumsum(begins) - 1
        long_enough = (np.bincount(segment, minlength=1) >= shortest)[segment] if len(stays) else np.zeros(0, bool)
        before, place, segment = len(place), stays[long_enough], segment[long_enough]
        if len(place) > before - before // 16 - 1:
            break
    return place


def _names(words: np.ndarray) -> list[np.ndarray]:
    """For window sizes 1, 2, 4 and so on, a number for each window, equal where the windows' words are.

    Windows that pass an end get negative numbers of their own.  The list ends before the size at which
    no two windows are equal, so no two stretches agree for longer than all its sizes together.
    """
    n, size, now, names = len(words), 1, words, []
    while True:
        names.append(np.concatenate([now, -1 - np.arange(len(now), n + size + 1)]))
        if 2 * size > n:
            return names
        pair = now[: n - 2 * size + 1] * (now.max() + 1) + now[size: n - size + 1]
        found, now = np.unique(pair, return_inverse=True)
        if len(found) == len(pair):
            return names
        size *= 2


def _reach(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on, onwards (way 1) or backwards (-1)."""
    reach = np.zeros(len(left), np.int64)
    for k in range(len(names) - 1, -1, -1):
        size = 1 << k
        shift = reach if way > 0 else 1 - size - reach
        reach = reach + size * (names[k][left + shift] == names[k][right + shift])
    return reach


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of every run in a text of numbered words, by start and then period.

    A run has its smallest period at least twice and ``shortest`` words or more, and
    no word beside it continues the period.
    """
    place = surviving(words, shortest)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    cuts = np.flatnonzero(np.diff(place) > 1) + 1
    longest = int(np.diff([0, *cuts, len(place)]).max())
    kept = np.insert(words[place], cuts, words.max() + 1 + np.arange(len(cuts)))  # nothing runs across a cut
    place = np.insert(place, cuts, -1)
    names, found = _names(kept), []
    lags = np.arange(1, longest // 2 + 1)
    looks = -(-(len(kept) - lags) // lags)
    part = np.cumsum(looks) // PLACES
    for some in np.split(np.arange(len(lags)), np.flatnonzero(np.diff(part)) + 1):
        lag = np.repeat(lags[some], looks[some])
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(looks[some]) - looks[some], looks[some])) * lag
        again = kept[at] == kept[at + lag]
        at, lag = at[again], lag[again]
        before = _reach(names, at - 1, at - 1 + lag, -1)
        length = before + _reach(names, at, at + lag, 1) + lag
        run = length >= np.maximum(shortest, 2 * lag)
        found.append(np.stack([at - before, length, lag], 1)[run])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    fresh = np.ones(len(runs), bool)  # a stretch also has the multiples of its smallest period
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(words: list[bytes]) -> np.ndarray:
    number: dict[bytes, int] = {}
    return np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each whole text, and its words with every run cut to one period.

    Words are split at ASCII white space and ``collapsed`` joins them by one space; a word goes if any run
    holds it after that run's first period.  Null and blank texts have no runs and an empty ``collapsed``.
    Each input row gives one row, also with a null or repeated id; other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, texts = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = periodic_runs(_numbered(words), shortest) if len(words) >= shortest else ()
                if len(runs):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                every.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] if len(runs) else [])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(every, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
