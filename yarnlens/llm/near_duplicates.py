"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Its signature falls into several
trees; in each, documents are sorted by that tree's hash values, so that those
with long common prefixes stand together.  Where a shared prefix of two values
holds few documents, all of them are candidates; where it is crowded, the prefix
grows until its region is small, and each document also keeps its next neighbours
in the order.  Crowded regions that still hold several groups are then joined on each
document's rarest shingles, which loses no pair.  Candidates whose signatures agree well enough are then confirmed
on their full sets, and confirmed links are joined to groups.

Exact copies of a set are folded to one first.  Links are confirmed in two steps:
each document's most alike candidates, then every candidate pair that still lies
in two groups.  Pairs inside a group need no check, so a large group of copies
costs in proportion to its size.  Sorting is a range shuffle with ids in the key,
which also splits a region that holds a large part of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.functions.components import connected_components
from yarnlens.llm import buffers as b
from yarnlens.llm.joins import stored
from yarnlens.session import shared_dir

TREES = 10
DEPTH = 8
#: The shortest common prefix of candidates.
LEAST_DEPTH = 2
#: A region with more documents is split by a longer prefix.
REGION = 32
#: Documents are also compared with so many of their successors in a tree's order.
NEIGHBOURS = 4
#: How far the estimated similarity of candidates may lie below the threshold (over four standard deviations).
SLACK = 0.18
#: Bits of a set's parities, a multiple of 64.
PARITIES = 512
#: Shingles are counted in so many classes, to tell common ones from rare ones.
SHINGLE_CLASSES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, one text after another, and each text's bounds.

    Letters A to Z are lower-cased.  A text with fewer words than a shingle has one
    shingle, all its words; a text without words has none.
    """
    data, bounds = b.text_bytes(column)
    data = _LOWER[data]
    starts, ends = b.runs(~b.SPACE[data], bounds)
    hashes = b.SpanHashes(data).of(starts, ends)
    per_row = np.searchsorted(starts, bounds)
    count = np.diff(per_row)
    first = np.repeat(np.arange(len(count)), np.where(count >= words, count - words + 1, np.minimum(count, 1)))
    begins = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=len(count)))])
    at = np.arange(len(first)) - begins[first] + per_row[first]
    value = b.SpanHashes(hashes).of(at, np.minimum(at + words, per_row[first + 1]))
    order = np.lexsort((value, first))
    first, value = first[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (first[1:] != first[:-1])
    return value[new], np.searchsorted(first[new], np.arange(len(count) + 1))


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 16-bit hash value per seed and row; rows without a shingle get zeros."""
    out = np.zeros((len(bounds) - 1, len(_SEEDS)), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(0x5851F42D4C957F2D)) >> np.uint64(8), bounds[full])
            out[full, i] = b.mixed(least) >> np.uint64(48)
    return out


def _features(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles``, the hash of the set and the signature of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), words)
                total = b.SpanHashes(values).of(bounds[:-1], bounds[1:])
                other = b.SpanHashes(b.mixed(values)).of(bounds[:-1], bounds[1:])
                whole = np.stack([total, other], 1)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds)), pa.array([x.tobytes() for x in whole], pa.binary()),
                    pa.array([x.tobytes() for x in _signatures(values, bounds)], pa.binary()),
                ], ["doc_id", "n_shingles", "whole", "signature"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, whole binary, signature binary")


def regions(prefixes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut sorted signature rows into runs with a common prefix, deeper where a run is crowded."""
    todo = [(0, len(prefixes), 0)]
    while todo:
        start, end, depth = todo.pop()
        if end - start < 2:
            continue
        if depth >= LEAST_DEPTH and (end - start <= REGION or depth == prefixes.shape[1]):
            for i in range(start, end, REGION):  # at full depth all stand for the same values
                yield i, min(end, i + REGION)
            continue
        depth = max(depth + 1, LEAST_DEPTH)
        cuts = np.flatnonzero((prefixes[start + 1: end, :depth] != prefixes[start: end - 1, :depth]).any(1)) + start + 1
        edges = [start, *cuts.tolist(), end]
        todo += [(i, j, depth) for i, j in zip(edges, edges[1:]) if j - i > 1]


def _pairs(ids: np.ndarray, trees: np.ndarray, signatures: np.ndarray, least: float) -> pa.RecordBatch:
    """Candidate pairs among rows sorted by tree and that tree's values, with their estimated similarity."""
    found = []
    for tree in np.unique(trees):
        own = np.flatnonzero(trees == tree)
        values = signatures[own, tree * DEPTH: (tree + 1) * DEPTH]
        for start, end in regions(values):
            i, j = np.triu_indices(end - start, 1)
            found.append((own[0] + start + i, own[0] + start + j))
        for step in range(1, NEIGHBOURS + 1):
            near = np.flatnonzero((values[step:, :LEAST_DEPTH] == values[:-step, :LEAST_DEPTH]).all(1)) + own[0]
            found.append((near, near + step))
    i, j = (np.concatenate([np.zeros(0, np.int64), *(x[k] for x in found)]) for k in (0, 1))
    alike = np.zeros(len(i), np.float32)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        alike[part] = (signatures[i[part]] == signatures[j[part]]).mean(1)
    good = alike >= least
    i, j = ids[i[good]], ids[j[good]]
    keys, at = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)], 1), axis=0, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(alike[good][at])], ["a", "b", "alike"])


def _candidates(sets: DataFrame, least: float) -> DataFrame:
    """``a, b, alike`` of pairs that stand close together in some tree's order."""
    order = F.substring("signature", F.col("tree") * 2 * DEPTH + 1, F.lit(2 * DEPTH))
    rows = sets.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "doc_id", "signature")
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("order", order).repartitionByRange(parts, "tree", "order", "doc_id")
    edge = REGION

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = TREES * DEPTH
        flat = b"".join(table.column("signature").to_pylist())
        return (table.column("doc_id").to_numpy(), table.column("tree").to_numpy(),
                np.frombuffer(flat, np.uint16).reshape(-1, width))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of each batch; a batch begins with the last rows of the one before."""
        place, held, first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if first:
                yield _edge_rows(table.slice(0, edge), place)
            first = False
            table = pa.concat_tables([held, table]) if held is not None else table
            yield _with_nulls(_pairs(*arrays(table), least))
            held = table.slice(max(0, len(table) - edge))
        if held is not None:
            yield _edge_rows(held, place + 1)

    schema = "a long, b long, alike float, edge int, tree int, signature binary"
    found = rows.sortWithinPartitions("tree", "order", "doc_id").select("doc_id", "tree", "signature").mapInArrow(
        compare, schema).checkpoint()

    def join_edges(key: tuple, table: pa.Table) -> pa.Table:
        """Pairs across the border of two neighbouring partitions."""
        table = table.rename_columns(["doc_id" if x == "a" else x for x in table.column_names])
        ids, trees, signatures = arrays(table)
        own = signatures.reshape(len(ids), TREES, DEPTH)[np.arange(len(ids)), trees]
        order = np.lexsort((ids, *own.T[::-1], trees))
        return pa.Table.from_batches([_pairs(ids[order], trees[order], signatures[order], least)])

    across = found.where("edge is not null").select("a", "tree", "signature", "edge").groupBy("edge").applyInArrow(
        join_edges, "a long, b long, alike float")
    return found.where("edge is null").select("a", "b", "alike").unionAll(across).groupBy("a", "b").agg(F.max("alike").alias("alike"))


def _edge_rows(table: pa.Table, place: int) -> pa.RecordBatch:
    n = len(table)
    return pa.RecordBatch.from_arrays([
        table.column("doc_id").combine_chunks(), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float32()),
        pa.array([place] * n, pa.int32()), table.column("tree").combine_chunks().cast(pa.int32()),
        table.column("signature").combine_chunks()], ["a", "b", "alike", "edge", "tree", "signature"])


def _with_nulls(pairs: pa.RecordBatch) -> pa.RecordBatch:
    n = pairs.num_rows
    return pa.RecordBatch.from_arrays([*pairs.columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                                      ["a", "b", "alike", "edge", "tree", "signature"])


def _crowded(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, group`` of documents in crowded regions that hold more than one group."""
    prefix = F.substring("signature", F.col("tree") * 2 * DEPTH + 1, F.lit(2 * LEAST_DEPTH))
    rows = sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group"), "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = rows.select("doc_id", "group", "tree", prefix.alias("prefix"))
    full = rows.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    full = full.where((F.col("n") > REGION) & (F.col("low") < F.col("high"))).select("tree", "prefix")
    return rows.join(full, ["tree", "prefix"], "left_semi").select("doc_id", "group").distinct()


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """For each class of shingles how common it is, from 0 to 255.

    It is counted in the first thousand sets of each partition.  Shingles are only ordered by it, so
    it decides how many sets share a rare one, never which pairs are found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(batch.column("shingles").flatten().to_numpy().view(np.uint64) % np.uint64(SHINGLE_CLASSES), return_counts=True)
            often = n > 2
            yield pa.RecordBatch.from_arrays([pa.array(found[often].astype(np.int32)), pa.array(n[often])], ["class", "n"])

    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    some = sets.select("shingles", number.alias("number")).where("number < 1000").select("shingles")
    rows = some.mapInArrow(count, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SHINGLE_CLASSES, np.uint8)
    common[rows.column("class").to_numpy()] = np.minimum(8 * np.log2(rows.column("n").to_numpy().astype(float)), 255)
    return common


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, size, rare, parity``: each set's size and rarest shingles, one more than similar sets may lack.

    ``parity`` tells for each of :data:`PARITIES` hash values whether an odd number of the set's shingles has it.
    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    common = _common_shingles(sets)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("shingles")
                size, values = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
                rows = np.repeat(np.arange(len(lists)), size)
                bit = b.mixed(values) % np.uint64(PARITIES)
                odd = np.bincount(rows * PARITIES + bit.astype(np.int64), minlength=len(lists) * PARITIES) & 1
                packed = pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64))
                bounds = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * (PARITIES // 64))
                order = np.lexsort((values, common[values % np.uint64(SHINGLE_CLASSES)], rows))
                most = size * (100 - percent) // 100 + 1
                used = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size) < most[rows]
                rare = pa.array(values[order][used].view(np.int64))
                ends = pa.array(np.concatenate([[0], np.cumsum(np.minimum(most, size))]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(size), pa.ListArray.from_arrays(ends, rare), pa.ListArray.from_arrays(bounds, packed),
                ], ["doc_id", "size", "rare", "parity"])

    return sets.select("doc_id", "shingles").mapInArrow(measure, "doc_id long, size long, rare array<long>, parity array<long>")


def _sharing_rare_shingles(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` from different groups that share one of their rarest shingles and may be alike.

    Similar sets of which one has ``n`` shingles share ``percent`` of these at least, so they
    have one in common among the rarest of each, one more than may differ: no pair is lost.
    Shingles that only one group has among its rarest are left out before sets are compared.
    Pairs whose parities differ in more bits than alike sets may differ in shingles are left out.
    """
    rarest = stored(crowd.join(_rarest(sets, percent), "doc_id"))
    rare = rarest.select("doc_id", "group", F.explode("rare").alias("shingle"))
    mixed = rare.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rare = stored(rare.join(mixed.select("shingle"), "shingle").select("doc_id", "shingle"))
    rare = rare.join(rarest.select("doc_id", "group", "size", "parity"), "doc_id")
    left, right = rare.alias("l"), rare.alias("r")
    differing = sum(F.bit_count(F.col("l.parity")[i].bitwiseXOR(F.col("r.parity")[i])) for i in range(PARITIES // 64))
    both = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.doc_id") < F.col("r.doc_id")) & (F.col("l.group") != F.col("r.group"))
                     & (100 * F.least("l.size", "r.size") >= percent * F.greatest("l.size", "r.size"))
                     & ((100 + percent) * differing <= (100 - percent) * (F.col("l.size") + F.col("r.size"))))
    return both.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per input row.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a group is named by its smallest id, whose row
    is kept.  Texts that are null or have no words are linked with nothing.  Rows
    that share an id count as one document; a row without an id is its own group
    with a null name and is kept.  Other columns are ignored, whatever their names.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    features = _features(own, words).checkpoint()
    named = features.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("whole").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    classes = classes.select("whole", "first.doc_id", "first.signature").checkpoint()
    pairs = _candidates(classes, percent / 100 - SLACK).checkpoint()

    ends = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = _shingle_arrays(own.join(ends, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]).checkpoint()

    best = pairs.select("a", "b", "alike", F.explode(F.array("a", "b")).alias("own"))
    best = best.groupBy("own").agg(F.max(F.struct("alike", "a", "b")).alias("x")).select("x.a", "x.b").distinct()
    links = _confirmed(best, sets, percent).checkpoint()
    groups = connected_components(links)
    place = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
    apart = pairs.join(place("a"), "a", "left").join(place("b"), "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b").join(best, ["a", "b"], "left_anti")
    links = links.unionAll(_confirmed(apart, sets, percent)).checkpoint()
    crowd = _crowded(classes, connected_components(links)).checkpoint()
    if not crowd.isEmpty():
        sets = _shingle_arrays(own.join(crowd.select("doc_id"), "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]).checkpoint()
        links = links.unionAll(_confirmed(_sharing_rare_shingles(crowd, sets, percent), sets, percent))

    same = named.join(classes.select("whole", F.col("doc_id").alias("first")), "whole").where("doc_id <> first")
    groups = connected_components(links.unionAll(same.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    found = features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _shingle_arrays(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` with the full set of each row."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), words)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, shingles array<long>")
