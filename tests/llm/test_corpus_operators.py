"""Each corpus operator against brute force or an exact round trip, on made-up rows with odd cases among them."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tokenizers

from yarnlens.functions.components import connected_components
from yarnlens.llm import (bpe, buffers, exact_dedup, license_scan, near_duplicates, packing, personal_data, quality,
                          suffix_dedup, toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACE = r"[\x20\x09-\x0D]+"
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru", "é") for b in ("te", "no", "sa", "pi") for c in ("r", "n", "st", "la")]


def words(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def texts():
    """Invented texts: plain, copied, nearly copied, with a shared passage, empty, null, very long."""
    passage = " ".join(words(1, 40))
    near = words(2, 120)
    near[60] = "changed"
    return [
        " ".join(words(2, 120)), " ".join(near), "  ".join(words(2, 120)), f"{' '.join(words(3, 50))}\n{passage}.",
        f"{passage}.\n{' '.join(words(4, 50))}", "", None, " \n\t ", "one", "one", "two words", "Two WORDS",
        " ".join(words(5, 9000)), "x" * 5000, "don't <|endoftext|> 汉字 12345  \n\n end",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that results use too."""
    rows = [(i, t, "a", True, 7) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, kept boolean, numbers int")


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, a repeated row and an id with two texts."""
    rows = [(None, "no id here"), (None, None), (1, "same"), (1, "same"), (1, "other text of the same id"), (2, "same")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (9, 9), (900, 900)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500, 900: 900}


def test_hashes_tell_regular_texts_apart_and_letters_are_those_of_the_library(spark):
    """Two words of 4096 letters whose hashes agree in any sum modulo a power of two, and characters of recent scripts."""
    order = [0]
    for _ in range(12):
        order += [1 - x for x in order]
    one, other = ("".join(pair[x] for x in order) for pair in ("ab", "ba"))
    rows = [(1, f"{one} {other}"), (2, "a\u1c89b1\u1c89 \U000105c0x \U00010d40\U00010d4a.")]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    found = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {
        i: library.encode(text, add_special_tokens=False).ids for i, text in rows}


def test_encoding_equals_the_tokenizers_library_and_decodes_back(docs):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(TOKENIZER)
    found = by_id(bpe.decode_documents(bpe.encode_documents(docs, TOKENIZER), TOKENIZER))
    for i, text in enumerate(texts()):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")


def test_packing_loses_no_token_and_leaves_no_gap(docs):
    rows = packing.pack_documents(docs, TOKENIZER, window=64).collect()
    whole = by_id(bpe.encode_documents(docs, TOKENIZER))
    for i in whole:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == bytes(whole[i].ids) + b"\0" * 4
        assert sum(r.length for r in own) == own[0].doc_tokens
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_quality_counts_match_brute_force(docs):
    found = by_id(quality.line_first_quality(docs))
    for i, text in enumerate(texts()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[j: j + 8]) for j in range(len(own) - 7)]
        covered = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(own) < 999 else None
        assert (found[i].n_words, found[i].word_chars) == (len(own), sum(map(len, own)))
        assert found[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert covered is None or found[i].n_repeat_words == len(covered)
        assert not found[i].kept or not found[i].base_failed


def test_exact_duplicates_keep_the_smallest_id(spark, docs, odd, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    found = by_id(exact_dedup.exact_duplicates(spark, str(tmp_path / "docs")))
    normal = [re.sub(SPACE, " ", t or "") for t in texts()]
    for i, text in enumerate(normal):
        assert (found[i].keep_id, found[i].group_size) == (normal.index(text), normal.count(text))
        assert found[i].digest == hashlib.sha256(text.encode()).hexdigest()
    weak = by_id(exact_dedup.exact_duplicates(spark, str(tmp_path / "docs"), digest=lambda text: text.substr(1, 1)))
    assert {i: r.keep_id for i, r in weak.items()} == {i: r.keep_id for i, r in found.items()}
    odd.write.parquet(str(tmp_path / "odd"))
    rows = exact_dedup.exact_duplicates(spark, str(tmp_path / "odd")).collect()
    assert sum(r.kept for r in rows) == 4 and len(rows) == 6


def test_near_duplicates_match_brute_force(docs, odd):
    found = by_id(near_duplicates.near_duplicate_groups(docs, words=3, percent=85))
    sets = []
    for text in texts():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[j: j + 3]) for j in range(max(1, len(own) - 2))} if own else set())
    for i, own in enumerate(sets):
        first = next((j for j, x in enumerate(sets) if own and 100 * len(x & own) >= 85 * len(x | own)), i)
        assert (found[i].n_shingles, found[i].component_id) == (len(own), first)
    assert len(near_duplicates.near_duplicate_groups(odd).collect()) == 6


def test_near_duplicates_among_many_pages_of_one_frame(spark):
    """Invented pages that share most of their text; one in fifty has a near copy, far behind."""
    frame = " ".join(words(50, 300))
    own = [words(2000 + i, 130) for i in range(600)]
    copies = [[*own[i][:100], *words(5000 + i, 30)] for i in range(0, 600, 50)]
    rows = [(i, f"{frame} {' '.join(x)}") for i, x in enumerate(own + copies)]
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: x.component_id for i, x in found.items() if not x.kept} == {600 + i: 50 * i for i in range(12)}


def test_words_have_one_hash_wherever_they_stand():
    spans = [b"a", b"ab", b"eight888", b"nine99999", b"x" * 1024, b"x" * 1025, b"", b"a", b"x" * 1025, b"nine99999"]
    ends = np.cumsum([len(x) for x in spans])
    found = buffers.word_hashes(np.frombuffer(b"".join(spans), np.uint8), ends - [len(x) for x in spans], ends).tolist()
    assert len(set(found)) == len(set(spans)) == 7 and found[7:] == [found[0], found[5], found[3]]


def edits_of(left, right):
    """Edit distance by the plain table."""
    row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(right, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_passages_match_brute_force(docs, odd):
    found, seen = by_id(suffix_dedup.remove_repeated_passages(docs)), set()
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        own = [data[j: j + 50] for j in range(len(data) - 49)]
        gone = {j + k for j, x in enumerate(own) if x in seen for k in range(50)}
        seen.update(own)
        assert bytes(found[i].kept) == bytes(x for j, x in enumerate(data) if j not in gone)
        assert found[i].n_spans == sum(j - 1 not in gone for j in gone)
    assert suffix_dedup.remove_repeated_passages(odd).count() == 6


def test_personal_data_is_found_learned_and_masked(spark):
    """All addresses and numbers here are invented."""
    known = [f"id {n}.example@mail.example.com then" for n in ("ann", "bob", "cyd", "dee", "eve", "fay", "gus", "hal")]
    rows = list(enumerate([f"{t} contact badge {i}0.1.2.{i} ok" for i, t in enumerate(known)]))
    rows += [(20, "contact badge X-99887766 ok"), (21, None), (22, "on 2024 or 300.1.1.1"), (23, "call +1 (555) 010-9999 é 4111 1111 1111 1111")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert found[0] == "id <email> then contact badge <ip> ok" and found[20] == "contact badge <identifier> ok"
    assert found[21] is None and found[22] == rows[10][1] and found[23] == "call <phone> é <card>"


def test_a_text_full_of_numbers_is_masked_across_blocks(spark):
    """Invented addresses and numbers, many more than one block holds."""
    text = " ".join(f"é{i} 10.0.{i % 256}.{i // 256 % 256} no. {i + 10**6}" for i in range(6_000))
    found = personal_data.mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert re.sub(r"no\. ([0-9]+|<identifier>)", "no.", found) == " ".join(f"é{i} <ip> no." for i in range(6_000))


def test_tokens_that_overlap_known_formats_are_left_out(spark):
    chance = random.Random(3)
    spans = sorted({(chance.randrange(2), s, s + chance.randrange(1, 9), chance.random() < 0.4) for s in chance.choices(range(200), k=90)})
    found = personal_data._apart(spark.createDataFrame(spans, "key long, start int, end int, known boolean")).collect()
    free = [x for x in spans if x[3] or not any(y[3] and x[0] == y[0] and y[1] < x[2] and y[2] > x[1] for y in spans)]
    assert sorted(map(tuple, found)) == free and len(free) < len(spans)


def test_words_before_any_known_identifier_are_learned(spark):
    """All addresses and numbers here are invented."""
    names = ("ann", "bob", "cyd", "dee", "eve", "fay", "gus", "hal")
    rows = [f"please write to {name}@mail.example.com today" for name in names]
    rows += [f"reach me under +1 (555) 010-99{i}{i} today" for i in range(8)]
    rows += [f"paid by card {card} today" for card in ("4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "5105 1051 0510 5100",
                                                       "4222 2222 2222 2220")]
    n = len(rows)
    rows += ["please write to box-77441 today", "reach me under 0109955 today", "paid by card K-445566 today", "in (2019) 12345 came"]
    found = by_id(personal_data.mask_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[n + i].text for i in range(4)] == ["please write to <identifier> today", "reach me under <identifier> today",
                                                     "paid by card <identifier> today", "in (2019) 12345 came"]


def test_toxic_texts_score_higher_even_misspelt():
    """Insults stand in for toxic texts; the training texts are invented."""
    import pyarrow as pa

    clean = [" ".join(words(i, 40)) for i in range(600)]
    toxic = [f"{' '.join(words(1000 + i, 30))} you idiot and moron" for i in range(300)]
    model = toxicity.fit(clean[:500] + toxic[:250], [0] * 500 + [1] * 250)
    held_out = toxicity.scores(pa.array(clean[500:] + toxic[250:] + ["idiots, morrons", "", None]), model)
    assert (held_out[:100] < 0.5).mean() > 0.95 and (held_out[100:150] >= 0.5).mean() > 0.95 and held_out[150] > 0.5
    assert ((0 <= held_out) & (held_out <= 1)).all()


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/c/LICENSE", license_scan.TEMPLATES["Apache-2.0"]),
            ("a/c/d/y.py", None), ("a/c/z.py", "line\nLicensed under CC BY-NC 4.0."), ("e/f.py", "a license plate"), (None, "text")]
    found = {r.path: r.licence for r in license_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/c/LICENSE": "Apache-2.0", "a/c/d/y.py": "Apache-2.0",
                     "a/c/z.py": "CC-BY-NC-4.0", "e/f.py": None, None: None}


def test_licence_texts_and_wrapped_headers_are_recognised(spark):
    """The files are invented, the licence texts are the usual ones."""
    texts = license_scan.full_texts()
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some One\n\n{text}") for name, text in texts.items()]
    rows += [(f"{name}/src/a.py", "code") for name in texts]
    rows += [("x/wrapped.py", "# This work is licensed under the GNU\n# General Public License, version 3.\n\nimport os"),
             ("x/mit.c", "".join(f" * {x}\n" for x in texts["MIT"].splitlines()) + "int main() {}"), ("x/plain.c", "// adds two numbers\nint x;")]
    found = {r.path: r.licence for r in license_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: path.split("/")[0] for path, _ in rows[:-3]} | {"x/wrapped.py": "GPL-3.0", "x/mit.c": "MIT", "x/plain.c": None}


def test_training_needs_few_bytes_for_each_subword():
    """Invented texts of random letters, so that nearly every subword is a new one."""
    import pyarrow as pa

    draw = np.random.default_rng(4)
    texts = ["".join(map(chr, x)) for x in draw.choice([32, *range(97, 123)], (400, 4000))]
    entries = sum(len(toxicity.bags(pa.array(texts[i: i + 50]))[0]) for i in range(0, 400, 50))
    tracemalloc.start()
    toxicity.fit(texts, [i % 2 for i in range(400)], steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * entries


def test_unlike_sets_with_common_rare_shingles_are_not_paired(spark):
    """Shingles come in several documents each, but only two documents are alike enough."""
    draw = random.Random(8)
    rows = [(i, draw.sample(range(1500), 100)) for i in range(60)]
    rows.append((60, rows[3][1][:93] + list(range(2000, 2007))))
    sets = spark.createDataFrame(rows, "doc_id long, shingles array<long>")
    pairs = near_duplicates._sharing_rare_shingles(sets.selectExpr("doc_id", "doc_id as group"), sets, 85)
    assert [tuple(r) for r in pairs.collect()] == [(3, 60)]


def test_scoring_needs_little_memory_whatever_the_batch():
    """Invented texts, eight megabytes in one batch."""
    import pyarrow as pa

    from yarnlens.llm import buffers

    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(words(i, 400)) for i in range(3500)])], ["text"])
    model = toxicity.ToxicityModel(np.ones(1 << toxicity.BUCKET_BITS, np.float32), 0.0)
    tracemalloc.start()
    found = np.concatenate([toxicity.scores(part.column("text"), model) for part in buffers.slices(batch, "text", toxicity.SLICE_BYTES)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3500 and peak < 80 << 20


def test_rarest_shingles_are_few_and_lose_no_pair(spark):
    """Sets that share many common shingles; some have a partner that is just alike enough."""
    draw = random.Random(12)
    own = [[*range(100), *draw.sample(range(1000, 10**9), 85)] for _ in range(40)]
    near = [[*x[:170], *draw.sample(range(1000, 10**9), 15)] for x in own[:10]]
    rows = [(i, draw.sample(x, len(x))) for i, x in enumerate(own + near)]
    sets = spark.createDataFrame(rows, "doc_id long, shingles array<long>").coalesce(1)
    rarest = near_duplicates._rarest(sets, 85).collect()
    assert all(len(r.rare) == 28 and min(r.rare) >= 1000 for r in rarest)
    pairs = near_duplicates._sharing_rare_shingles(sets.selectExpr("doc_id", "doc_id as group"), sets, 85).collect()
    assert {(i, 40 + i) for i in range(10)} == {tuple(r) for r in pairs}
