"""Periodic runs against a scan of every lag, and collapsed texts through Spark."""

import random

import numpy as np

from yarnlens.llm import periodic_runs as p


def every_run(words, shortest=12):
    """All runs by looking at every lag and every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(shortest, 2 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_a_scan_of_every_lag():
    rng = random.Random(5)
    for case in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 8, 60])), k=rng.randrange(90))
        for _ in range(rng.randrange(3)):
            phrase = words[: rng.randrange(1, 20)]
            at = rng.randrange(len(words) + 1)
            words[at:at] = phrase * rng.randrange(1, 5)
        if case % 50 == 0:
            words = words * 3 + list(range(100, 400)) + words
        found = p.periodic_runs(np.array(words, np.int64)) if words else np.zeros((0, 3), int)
        assert [(s, q, n) for s, n, q in found.tolist()] == every_run(words), words


def test_very_long_texts_are_scanned_in_parts(monkeypatch):
    rng = random.Random(6)
    words = rng.choices(range(2000), k=3000) * 3 + [7] * 500
    whole = p.periodic_runs(np.array(words))
    monkeypatch.setattr(p, "PLACES", 100)
    assert (p.periodic_runs(np.array(words)) == whole).all()
    assert [0, 9000, 3000] in whole.tolist()


def test_collapsed_texts(spark):
    """Invented texts; the clashing columns are not read."""
    phrase = "over and over again"
    rows = [(1, f"It goes {phrase} {phrase}\n{phrase} {phrase} until dawn"), (2, None), (3, " \t"), (None, "plain text"), (4, "no " * 30), (4, "x")]
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], "doc_id long, text string, runs int, collapsed string")
    found = sorted(((r.doc_id, r.runs, r.collapsed) for r in p.collapse_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, [(2, 16, 4)], f"It goes {phrase} until dawn"), (2, [], ""), (3, [], ""), (None, [], "plain text"), (4, [(0, 30, 1)], "no"), (4, [], "x")], key=str)
    assert p.collapse_runs(docs.limit(0)).count() == 0
