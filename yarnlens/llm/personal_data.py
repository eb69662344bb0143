"""Personal data in documents: known formats, and identifiers learned from their context.

Mail addresses, IP addresses, card and phone numbers have formats of their own.
All of them seed a bootstrap: the words before an identifier form a pattern, and patterns
and identifiers make a graph, together with other tokens that have enough digits.  A pattern is as trustworthy as the identifiers it
introduces, an identifier as trustworthy as its best pattern, and both are scored in
turn for a few rounds.  What trusted patterns introduce counts as personal data even
if it has no known format.

Everything runs as Spark expressions, joins and aggregations.  Edges of the graph are
combined before they are shuffled, so a very common word is one row per task, and text
itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yarnlens.llm.joins import split_by_key
from yarnlens.session import shared_dir

#: Where a match may begin is stated first, so that long runs of one class are scanned once.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The name of learned identifiers, after the known kinds.
LEARNED = "identifier"
KINDS = (*FORMATS, LEARNED)

#: Tokens with a digit; those with enough digits may be identifiers.
_TOKEN = r"(?<![A-Za-z0-9._:/@+-])(?=[A-Za-z._:/@+-]*+[0-9])[A-Za-z0-9._:/@+-]++"
#: Long lists are built in blocks of so many items, as each item added to a list copies it.
BLOCK = 512
_SPAN = "struct<start: int, kind: int, end: int>"
_NAMED = "struct<start: int, end: int, name: string, contexts: array<string>>"


def _blocks(items: Column) -> Column:
    """A list cut into lists of :data:`BLOCK` items; an empty list gives one empty block."""
    starts = lambda x: F.sequence(F.lit(0), F.greatest(F.size(x) - 1, F.lit(0)), F.lit(BLOCK))
    # The list stands in a list of its own, so that it is computed once and not for every block.
    return F.transform(F.array(items), lambda x: F.transform(starts(x), lambda i: F.slice(x, i + 1, BLOCK)))[0]


def _matches(text: Column, pattern: str) -> Column:
    """``found, before, start, end`` of all matches: text, up to 80 characters before it, and character places."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("before"), found.alias("found"))
    row_type = "struct<found: string, before: string, start: int, end: int>"
    state = lambda at, last, rows: F.struct(at.alias("at"), last.alias("last"), rows.alias("rows"))

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["found"])
        before = F.right(F.concat(so_far["last"], pair["before"]), F.lit(80))
        row = F.struct(pair["found"].alias("found"), before.alias("before"), start.alias("start"), end.alias("end"))
        return state(end, F.right(F.concat(so_far["last"], pair["before"], pair["found"]), F.lit(80)), F.array_append(so_far["rows"], row))

    def block(so_far: Column, own: Column) -> Column:
        fresh = state(so_far["at"], so_far["last"], F.array().cast(f"array<{row_type}>"))
        return F.aggregate(own, fresh, step, lambda x: state(x["at"], x["last"], F.array_append(so_far["rows"], x["rows"])))

    none = state(F.lit(0), F.lit(""), F.array().cast(f"array<array<{row_type}>>"))
    return F.aggregate(_blocks(pairs), none, block, lambda x: F.flatten(x["rows"]))


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            part = F.regexp_replace(part, "^0+", "")
            return (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255"))
        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _known(text: Column, row: Callable[[int, Column], Column], of_type: str) -> Column:
    """What ``row`` makes of the kind's number and the match, for everything with a known format, in order."""
    empty = F.array().cast(f"array<{of_type}>")

    def of_kind(number: int, kind: str, pattern: str) -> Column:
        good = F.filter(_matches(text, pattern), lambda x: _valid(kind, x["found"]))
        sign = {"email": "@", "phone": "+"}.get(kind)
        rows = F.transform(good, lambda x: row(number, x))
        return F.when(text.contains(sign) if sign else text.rlike("[0-9]"), rows).otherwise(empty).cast(f"array<{of_type}>")

    return F.array_sort(F.concat(*(of_kind(i, *x) for i, x in enumerate(FORMATS.items()))))


def known_spans(text: Column) -> Column:
    """``start, kind, end`` of everything with a known format, by start and kind; ``end`` is exclusive."""
    return _known(text, lambda number, x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")), _SPAN)


def _named(x: Column) -> Column:
    """``start, end, name, contexts`` of a match; contexts are the one and two words before."""
    words = F.filter(F.split(F.regexp_replace(F.lower(x["before"]), "[0-9]", "0"), r"\s+"), lambda w: w != "")
    last = lambda n: F.array_join(F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), n), " ")
    return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lower(x["found"]).alias("name"),
                    F.array_distinct(F.array(last(1), last(2))).alias("contexts"))


def _candidates(text: Column, least_digits: int) -> Column:
    """Tokens that may be identifiers."""
    enough = F.filter(_matches(text, _TOKEN), lambda x: F.length(F.regexp_replace(x["found"], "[^0-9]", "")) >= least_digits)
    return F.transform(enough, _named)


def trusted_contexts(seen: DataFrame, rounds: int = 3, least_names: int = 3, trust: float = 0.8) -> DataFrame:
    """Contexts that introduce personal data, from rows ``context, name, known``.

    A name is trusted fully if it is known, else as much as its best context; a context
    as much as its names on average, one doubtful name added.  Contexts of fewer than
    ``least_names`` different names don't count.
    """
    edges = seen.where("context <> ''").groupBy("context", "name").agg(F.max("known").alias("known")).checkpoint()
    names = edges.groupBy("name").agg(F.max(F.col("known").cast("double")).alias("score"))
    for _ in range(rounds):
        scored = edges.join(names, "name").groupBy("context").agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("n"))
        contexts = scored.where(F.col("n") >= least_names).select("context", (F.col("sum") / (F.col("n") + 1)).alias("trust")).checkpoint()
        names = edges.join(contexts, "context", "left").groupBy("name").agg(
            F.greatest(F.max(F.col("known").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score"))
    return contexts.where(F.col("trust") >= trust).select("context")


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` less the tokens that overlap something with a known format in the same text."""
    of_text = Window.partitionBy("key")
    before = F.max(F.when(F.col("known"), F.col("end"))).over(of_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(F.col("known"), F.col("start"))).over(of_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    # A known span begins up to the token's start and must end by then, or it begins later and must not do so within the token.
    sides = spans.withColumn("before", before).withColumn("after", after)
    free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", "end") >= F.col("end"))
    return sides.where(F.col("known") | free).drop("before", "after")


def _learned_spans(docs: DataFrame, least_digits: int) -> DataFrame:
    """``key, learned``: spans of learned identifiers by the hash of the text, for texts that have some."""
    text = F.col("text")
    rows = docs.where(text.rlike("[0-9@]")).select(
        F.xxhash64("text").alias("key"), _known(text, lambda _, x: _named(x), _NAMED).alias("seeds"), _candidates(text, least_digits).alias("rows"))
    marked = lambda column, known: F.transform(column, lambda x: F.struct(x.alias("x"), F.lit(known).alias("known")))
    flat = rows.select("key", F.explode(F.concat(marked("seeds", True), marked("rows", False))).alias("row"))
    flat = _apart(flat.select("key", "row.x.*", "row.known").distinct()).checkpoint()
    trusted = trusted_contexts(flat.select(F.explode("contexts").alias("context"), "name", "known"))
    new = flat.where(~F.col("known")).select("key", "start", "end", F.explode("contexts").alias("context")).join(trusted, "context")
    span = F.struct("start", F.lit(len(FORMATS)).alias("kind"), "end")
    return new.groupBy("key").agg(F.array_sort(F.collect_set(span)).cast(f"array<{_SPAN}>").alias("learned"))


def with_spans(docs: DataFrame, text_col: str = "text", least_digits: int = 5) -> DataFrame:
    """``row, text, known, learned`` for every row of ``docs``: all its columns, its text and both sorts of spans.

    Null texts count as empty and have no spans; equal texts have equal spans.  Columns
    of ``docs`` may have any names.  At most one text's matches are held at a time.
    """
    shared_dir(docs.sparkSession)
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    learned = _learned_spans(packed.select("text"), least_digits).checkpoint()
    touched, rest = split_by_key(packed.withColumn("key", F.xxhash64("text")), learned, "key")
    empty = F.array().cast(f"array<{_SPAN}>")
    rows = touched.join(learned, "key", "left").select("row", "text", F.coalesce("learned", empty).alias("learned"))
    rows = rows.unionAll(rest.select("row", "text", empty.alias("learned")))
    return rows.select("row", "text", known_spans(F.col("text")).alias("known"), "learned")


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data replaced by its kind, as in ``<email>``; null texts stay null.

    Of overlapping spans the first one names the whole stretch.
    """
    found = with_spans(docs, text_col)
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def block(so_far: Column, own: Column) -> Column:
        """Adds the text from the last span's end up to the end of this block's spans."""
        begin = so_far["at"]
        part = F.substring(F.col("text"), begin + 1, F.greatest(F.array_max(F.transform(own, lambda x: x["end"])) - begin, F.lit(0)))

        def step(done: Column, x: Column) -> Column:
            before = F.substring(done["part"], done["at"] - begin + 1, x["start"] - done["at"])
            out = F.when(x["start"] >= done["at"], F.concat(done["out"], before, names[x["kind"]])).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], x["end"]).alias("at"), out.alias("out"), done["part"].alias("part"))

        fresh = F.struct(begin.alias("at"), F.lit("").alias("out"), part.alias("part"))
        return F.aggregate(own, fresh, step, lambda x: state(x["at"], F.array_append(so_far["out"], x["out"])))

    spans = F.array_sort(F.concat("known", "learned"))
    masked = F.aggregate(_blocks(spans), state(F.lit(0), F.array().cast("array<string>")), block, lambda x: F.concat(
        F.array_join(x["out"], ""), F.substring(F.col("text"), x["at"] + 1, F.char_length("text"))))
    text = F.when((F.size("known") + F.size("learned") > 0), masked).otherwise(F.col("row")[text_col])
    return found.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
