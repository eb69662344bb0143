"""Repair of conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn followed by user and assistant in
turn, or nothing at all.  Every conversation gets the cheapest edits that make it
so: keep a turn (free), give it to the other speaker (2), delete it (3) or insert
an empty one (2); a turn that breaks off costs 1 more unless it is deleted, and blank
or repeated turns must go.

Rows are dealt by conversation and sorted by turn, and one pass reads each task's
rows as they come.  Between two rows it holds only the few edit paths that can still
win, across the borders of Arrow batches.  What the way back needs, two bytes a row,
and the rows themselves go to a file in Spark's local folder once a conversation has
grown large, so memory doesn't grow with its length.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.llm.joins import split_by_key

#: What a conversation may hold in memory before it goes to disk.
SPILL_BYTES = 8 << 20

WHITE_SPACE = " \t\n\v\f\r"
_FAULTS = ("", "blank", "duplicate", "truncated")
_SOUND, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_REROLE, _DELETE, _INSERT = 2, 3, 2
#: The speaker after nothing, a system turn, a user turn and an assistant turn.
_ROLE_AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Inserts that end a conversation well.
_CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
#: No way on from one place is dearer by more than this than from another, so dearer paths never win.
_MARGIN = 5

_steps: list[tuple] = []


@lru_cache(None)
def _advance(paths: tuple, initial: str, fault: int) -> tuple[tuple, int, int]:
    """Take one more turn into the edit paths.

    ``paths`` are pairs of the last speaker's initial and a cost, in the order of
    their edits' letters.  Returns the new paths, what all of them cost, and the number of
    this step, under which ``_steps`` has each path's predecessor and letters.
    """
    best: dict[str, tuple] = {}
    for rank, (last, cost) in enumerate(paths):
        for insert in ("", "I"):
            if insert:
                last, cost = _ROLE_AFTER[last][0], cost + _INSERT
            edits = [("D", last, _DELETE)]
            if fault not in (_BLANK, _DUPLICATE):
                cut = int(fault == _TRUNCATED)
                follows = _ROLE_AFTER[last][0]
                edits.append(("R", follows, _REROLE + cut))
                if initial == follows or initial == "s" and last == "":
                    edits.append(("K", initial, cut))
            for letter, now, price in edits:
                option = (cost + price, rank, insert + letter)
                best[now] = min(option, best.get(now, option))
    least = min(best.values())[0]
    kept = sorted((rank, letters, cost - least, now) for now, (cost, rank, letters) in best.items() if cost <= least + _MARGIN)
    _steps.append(tuple((rank, letters) for rank, letters, _, _ in kept))
    return tuple((now, cost) for _, _, cost, now in kept), least, len(_steps) - 1


def _scratch() -> tempfile.SpooledTemporaryFile:
    """A file that stays in memory while it is small, else in the folder that Spark spills to."""
    return tempfile.SpooledTemporaryFile(SPILL_BYTES, dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)


class _Conversation:
    """The turns read so far of one conversation, and the edit paths over them."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.paths, self.cost, self.last = conv_id, (("", 0),), 0, None
        self.faults, self.illegal = [0] * len(_FAULTS), 0
        self.first_turn = self.last_turn = None
        self.turns = 0
        self._way, self._rows = _scratch(), _scratch()

    def add(self, turns: list, roles: list, texts: list, faults: list) -> None:
        """The next turns, in order."""
        way = array("H")
        for i, (turn, role, text) in enumerate(zip(turns, roles, texts)):
            if self.last:
                self.illegal += self.last[0][:1] + role[:1] not in ("su", "ua", "au")
                if not faults[i] == _BLANK and self.last == (role, text):
                    faults[i] = _DUPLICATE
            self.last = role, text
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
            self.faults[faults[i]] += 1
            self.paths, more, step = _advance(self.paths, role[:1], faults[i])
            self.cost += more
            way.append(step)
        self._way.write(way.tobytes())
        pickle.dump((turns, roles, texts, faults), self._rows)

    def _letters(self) -> Iterator[str]:
        """Each turn's edits on the cheapest path, last turn first; what closes the conversation leads."""
        closed = [(cost + _INSERT * len(_CLOSING[last]), rank, _CLOSING[last]) for rank, (last, cost) in enumerate(self.paths)]
        cost, rank, letters = min(closed)
        self.cost += cost
        yield letters
        end = self._way.tell()
        while end:
            start = max(0, end - (1 << 16))
            self._way.seek(start)
            for step in reversed(array("H", self._way.read(end - start))):
                rank, letters = _steps[step][rank]
                yield letters
            end = start

    def finish(self) -> None:
        """Settle the edits; ``audit`` has their initials in order."""
        letters = list(self._letters())
        self.audit = "".join(reversed(letters))

    def edited(self) -> Iterator[tuple]:
        """``turn, role, text, edit, fault`` of every kept, changed, deleted and inserted turn, in order."""
        self._rows.seek(0)
        audit, last = iter(self.audit), ""
        while True:
            try:
                block = pickle.load(self._rows)
            except EOFError:
                break
            for turn, role, text, fault in zip(*block):
                while (edit := next(audit)) == "I":
                    role_now = _ROLE_AFTER[last]
                    last = role_now[0]
                    yield None, role_now, "", "insert", None
                if edit == "R":
                    role = _ROLE_AFTER[last]
                if edit != "D":
                    last = role[:1]
                yield turn, role, text, {"K": "keep", "R": "rerole", "D": "delete"}[edit], _FAULTS[fault] or None
        for _ in audit:
            yield None, _ROLE_AFTER[last], "", "insert", None
            last = _ROLE_AFTER[last][0]

    def report(self) -> tuple:
        """One row of :func:`repair_reports`."""
        digest, joint = hashlib.sha256(), ""
        for _, role, text, edit, _ in self.edited():
            if edit != "delete":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, self.audit, digest.hexdigest())


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Every conversation of a task once its last row has come."""
    open_ = None
    for batch in batches:
        ids = batch["conv_id"].tolist()
        turns = [None if t is None else int(t) for t in batch["turn"]]
        columns = [turns, *(batch[c].tolist() for c in ("role", "text", "fault"))]
        edges = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if open_ is None or open_.conv_id != ids[start]:
                if open_:
                    open_.finish()
                    yield open_
                open_ = _Conversation(ids[start])
            open_.add(*(c[start:end] for c in columns))
    if open_:
        open_.finish()
        yield open_


def _in_order(turns: DataFrame) -> DataFrame:
    """Every turn with its fault, dealt by conversation and sorted.

    A turn's earlier copies are found by an aggregate over hashes; only turns that may be
    copies are joined with it.  Copies within one turn number lie side by side and are found in the pass.
    """
    rows = turns.select(F.col("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    keyed = rows.withColumns({"_place": place, "_copy": F.xxhash64("conv_id", "role", "text"), "_check": F.xxhash64("text", "role")})
    first = (keyed.groupBy("_copy", "_check").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
             .where("_first < _last").drop("_last").checkpoint())
    maybe, single = split_by_key(keyed, first, "_copy")
    marked = maybe.join(first, ["_copy", "_check"], "left").withColumn("again", F.coalesce(F.col("_place") > F.col("_first"), F.lit(False)))
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (F.when(end == "", _BLANK).when(F.col("again"), _DUPLICATE).when(~end.isin(".", "!", "?"), _TRUNCATED).otherwise(_SOUND))
    columns = ["conv_id", "turn", "role", "text"]
    every = marked.select(*columns, "again").unionAll(single.select(*columns, F.lit(False)))
    return (every.select(*columns, fault.alias("fault")).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All turns of ``conv_id, turn, role, text`` rows after repair, and what was done to each.

    ``position`` numbers a conversation's rows in order, deleted ones included; ``edit`` is
    keep, rerole, delete or insert and ``fault`` blank, duplicate, truncated or null.
    Null roles and texts count as empty.  Turns without a number come first, equal numbers
    are ordered by role and text, and a null ``conv_id`` is one conversation.  Other columns are ignored.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "position", "turn", "role", "text", "edit", "fault"]
        rows = []
        for conversation in _conversations(batches):
            for position, row in enumerate(conversation.edited()):
                rows.append((conversation.conv_id, position, None if row[0] is None else str(row[0]), *row[1:]))
                if len(rows) == 10_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    kind = turns.schema["conv_id"].dataType
    out = _in_order(turns).mapInPandas(
        repair, "conv_id string, position long, turn string, role string, text string, edit string, fault string")
    return out.withColumns({"conv_id": F.col("conv_id").cast(kind), "turn": F.col("turn").cast("long")})


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose speakers don't follow each
    other, ``audit`` spells the edits (Keep, Rerole, Delete, Insert; of equally cheap ones the first by
    letters), and ``digest`` is the SHA-256 of the repaired ``role:text`` lines.
    Odd rows count as in :func:`repaired_turns`; no rows give no reports.
    """
    names = ["conv_id", "gaps", *_FAULTS[1:], "illegal", "cost", "audit", "digest"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation in _conversations(batches):
            rows.append(conversation.report())
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    kind = turns.schema["conv_id"].dataType
    counts = ", ".join(f"{name} long" for name in names[1:7])
    out = _in_order(turns).mapInPandas(repair, f"conv_id string, {counts}, audit string, digest string")
    return out.withColumn("conv_id", F.col("conv_id").cast(kind))
