"""Conversation repair against a search through all edits, and odd rows through Spark."""

import hashlib
import random
from functools import lru_cache

import pytest

from yarnlens.llm import conversations as c

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost and letters of the best edits, by trying every edit at every place; ``rows`` are (initial, fault) pairs."""
    @lru_cache(None)
    def rest(i, last, inserts):
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        if inserts < 3:
            cost, letters = rest(i, AFTER[last], inserts + 1)
            ways.append((cost + 2, "I" + letters))
        if i < len(rows):
            initial, fault = rows[i]
            cost, letters = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + letters))
            if fault in (0, 3):
                cut = fault == 3
                cost, letters = rest(i + 1, AFTER[last], 0)
                ways.append((cost + 2 + cut, "R" + letters))
                if initial == AFTER[last] or (initial, last) == ("s", ""):
                    cost, letters = rest(i + 1, initial, 0)
                    ways.append((cost + cut, "K" + letters))
        return min(ways, default=(10**6, ""))

    return rest(0, "", 0)


def repaired(rows):
    conversation = c._Conversation("1")
    for start in range(0, len(rows), 3):
        some = rows[start: start + 3]
        conversation.add(list(range(start, start + len(some))), [r for r, _ in some],
                         [f"text {start + i}" for i in range(len(some))], [f for _, f in some])
    conversation.finish()
    return conversation


def test_edits_are_the_cheapest_and_first_by_letters():
    rng = random.Random(3)
    for _ in range(3000):
        rows = tuple((rng.choice("suaauaux"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(9)))
        found = repaired(rows)
        assert (found.cost, found.audit) == cheapest(rows), rows
        speakers = "".join(role[0] for _, role, _, edit, _ in found.edited() if edit != "delete")
        assert speakers.removeprefix("s") == "ua" * (len(speakers) // 2)
        assert speakers != "s"


def test_large_conversations_go_to_disk_and_come_out_the_same(monkeypatch):
    rng = random.Random(4)
    rows = [(rng.choice(["user", "assistant"]), rng.choice([0, 0, 0, 1, 3])) for _ in range(60_000)]
    expected = repaired(rows).report()
    monkeypatch.setattr(c, "SPILL_BYTES", 1000)
    assert repaired(rows).report() == expected


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns: sound, empty, repeated, cut off, without speaker or number, and a column that results use too."""
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 2, "assistant", "Hello.", 1),
        (2, 0, "user", "One.", 1), (2, 3, "user", "One.", 1), (2, 4, "assistant", " \n", 1), (2, 5, "assistant", "and then", 1),
        (3, None, None, "No speaker.", 1), (3, None, "user", None, 1), (3, 7, "user", "Twice!", 1), (3, 7, "user", "Twice!", 1),
        (None, 1, "user", "Whose?", 1),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")


def test_reports(turns):
    found = {r.conv_id: r for r in c.repair_reports(turns).collect()}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1].digest == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest()
    assert found[2][1:8] == (2, 1, 1, 1, 2, 7, "KDDK")
    assert found[3][1:8] == (0, 1, 1, 0, 3, 10, "RDRD")
    assert found[None].audit == "KI"


def test_turns_follow_the_edits(turns):
    rows = sorted((r for r in c.repaired_turns(turns).collect() if r.conv_id == 2), key=lambda r: r.position)
    assert [(r.turn, r.role, r.edit, r.fault) for r in rows] == [
        (0, "user", "keep", None), (3, "user", "delete", "duplicate"), (4, "assistant", "delete", "blank"),
        (5, "assistant", "keep", "truncated")]


def test_no_rows(turns):
    assert c.repair_reports(turns.limit(0)).count() == 0
    assert c.repaired_turns(turns.limit(0)).count() == 0
