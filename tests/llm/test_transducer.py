"""The transducer against the tiktoken library, and round trips through Spark."""

import base64
import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from yarnlens.llm import transducer as t

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
#: The split pattern as published with the vocabulary.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["it's I'll 'tis we've'd 's", "", " ", "don't  stop\n\n  now", "漢字かな交じり文 12345", "Ᲊ́ é", "x" * 3000, "<|endoftext|>", "\U0001f468‍\U0001f469 ok", "\x00\x01"]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PUBLISHED, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(ranks, library, monkeypatch):
    monkeypatch.setattr(t, "REMEMBERED", 5000)  # so that states are forgotten on the way
    machine, rng = t.Transducer(ranks), random.Random(8)
    texts = ODD + ["".join(rng.choices(a, k=rng.randrange(60))) for a in ("ab", "aeiourstln ", "漢字かな", "0123 ,.!", "éèêçabc'") for _ in range(300)]
    for text in texts:
        found = [i for piece in regex.findall(t.PIECES, text, regex.V1) for i in machine.encode(piece.encode())]
        assert found == library.encode_ordinary(text), text


def test_merges_of_a_made_up_vocabulary():
    """Ranks that no training gives: parts may have higher ranks than what they make up."""
    rng = random.Random(9)
    for _ in range(60):
        tokens = [b"a", b"b", b"c"] + sorted({bytes(rng.choices(b"abc", k=rng.randrange(2, 6))) for _ in range(12)}, key=lambda _: rng.random())
        ranks = {x: i for i, x in enumerate(tokens)}
        known = dict(ranks) | {bytes([i]): 1000 + i for i in range(256) if bytes([i]) not in ranks}
        library = tiktoken.Encoding("small", pat_str="[abc]+", mergeable_ranks=known, special_tokens={})
        machine = t.Transducer(known)
        for _ in range(60):
            text = bytes(rng.choices(b"abc", k=rng.randrange(1, 30)))
            assert machine.encode(text) == library.encode_ordinary(text.decode()), (tokens, text)


def test_characters_split_over_arrays():
    tokens = [bytes([i]) for i in range(256)]
    data = "aé漢\U0001f468".encode()
    assert list(t.decoded(tokens, (np.array([x]) for x in data))) == ["a", "", "é", "", "", "漢", "", "", "", "\U0001f468", ""]
    assert "".join(t.decoded(tokens, [np.array([0x61, 0xE6])])) == "a�"


def test_documents_round_trip(spark, library):
    rows = [(i, x, "clash") for i, x in enumerate(ODD)] + [(None, "no id", ""), (3, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = t.decode_with_ranks(t.encode_with_ranks(docs, RANKS), RANKS).collect()
    assert sorted((r.text, list(r.ids)) for r in found) == sorted((x or "", library.encode_ordinary(x or "")) for _, x, _ in rows)
    assert t.encode_with_ranks(docs.limit(0), RANKS).count() == 0
