"""The licence of every file: its own notice, or that of the nearest directory above it.

Notices are compared with templates as sparse TF-IDF vectors.  A term's weight comes
from all files.  Single lines, paragraphs, the comment a file begins with and licence files as a whole
are compared.  Of lines and paragraphs, only those that have one of a short template's rarest terms count:
without these terms they can't reach the threshold, so no match is lost.  A file
without a notice takes the licence of the nearest directory that has a licence file.

All steps are Spark expressions, joins and aggregations.  Template terms are the only
thing sent to every task, and their number is fixed.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices as projects write them, by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: What source files begin with, by SPDX identifier.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

#: Names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)[^/]*$"


#: Lines of a comment, and empty ones.
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"


def full_texts() -> dict[str, str]:
    """Whole licence texts by SPDX identifier."""
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in package_files("yarnlens.llm").joinpath("licences").iterdir()}


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda x: x != "")


def _idf(files: DataFrame, terms: list[str]) -> dict[str, float]:
    """Inverse document frequencies of the template terms over all files."""
    own = F.array_distinct(F.filter(_terms(F.col("text")), lambda x: x.isin(*terms)))
    counts = dict(files.select(F.explode(own).alias("term")).groupBy("term").count().collect())
    total = files.count()
    return {x: 1 + math.log((1 + total) / (1 + counts.get(x, 0))) for x in terms}


def scan_licences(files: DataFrame, threshold: float = 0.7, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``path, licence, similarity, source, inherited_from`` for every row of ``files (path, text)``.

    ``source`` is ``notice`` for a file with its own, ``directory`` for an inherited one, and
    null without any; of notices as similar the first by name counts, and of several
    licence files in a directory the most similar one.  Null texts have no notice, and a
    null path inherits nothing.  Other columns are ignored, whatever their names.
    """
    files = files.select("path", "text")
    short = [*templates.items(), *HEADERS.items()]
    known = [(name, _split(text)) for name, text in (*short, *sorted(full_texts().items()))]
    weight = _idf(files, sorted({x for _, bag in known for x in bag}))
    vectors, anchors = [], set()
    for i, (_, bag) in enumerate(known):
        vector = {x: n * weight[x] for x, n in Counter(bag).items()}
        norm = math.sqrt(sum(v * v for v in vector.values()))
        vectors.append({x: v / norm for x, v in vector.items()})
        rest = 1.0
        for x, v in sorted(vectors[i].items(), key=lambda x: (-weight[x[0]], -x[1], x[0])) if i < len(short) else ():
            if rest < threshold**2:  # what is left can't reach the threshold
                break
            anchors.add(x)
            rest -= v * v
    table = pa.table({"term": list(weight), "weight": list(weight.values()), "shares": [[v.get(x, 0.0) for v in vectors] for x in weight]})
    table = F.broadcast(files.sparkSession.createDataFrame(table))

    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n[^A-Za-z0-9\n]*+\n"), lambda x: x.contains("\n"))
    anchored = F.filter(F.concat(lines, paragraphs), lambda x: x.rlike(r"(?i)(?<![a-z0-9])(" + "|".join(sorted(anchors)) + r")(?![a-z0-9])"))
    code = F.array_position(F.transform(lines, lambda x: x.rlike(_COMMENT)), False).cast("int")
    opening = F.array_join(F.when(code > 0, F.slice(lines, 1, F.greatest(code - 1, F.lit(0)))).otherwise(lines), "\n")
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.col("text")).otherwise(opening)
    parts = files.where("text is not null").select("path", F.explode(F.array_distinct(F.concat(anchored, F.array(F.coalesce(whole, opening))))).alias("part"))
    terms = parts.select("path", F.xxhash64("part").alias("part"), F.explode(_terms(F.col("part"))).alias("term"))
    terms = terms.groupBy("path", "part", "term").agg(F.count(F.lit(1)).alias("n")).join(table, "term", "left")
    value = F.col("n") * F.coalesce("weight", F.lit(1.0))
    dots = [F.sum(value * F.coalesce(F.col("shares")[i], F.lit(0.0))).alias(f"dot{i}") for i in range(len(known))]
    sums = terms.groupBy("path", "part").agg(F.sqrt(F.sum(value * value)).alias("norm"), *dots)
    scores = [F.struct((F.col(f"dot{i}") / F.col("norm")).alias("similarity"), F.lit(name).alias("licence")) for i, (name, _) in enumerate(known)]
    own = sums.groupBy("path").agg(F.max(F.array_max(F.array(*scores))).alias("best")).where(F.col("best.similarity") >= threshold)

    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    licences = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.max("best").alias("of_above"))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = folders.select("folder", above.alias("above")).join(licences, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "of_above")).alias("x"))
    found = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    has = F.col("best").isNotNull()
    chosen = F.coalesce("best", "x.of_above")
    return found.select("path", chosen["licence"].alias("licence"), chosen["similarity"].alias("similarity"),
                        F.when(has, "notice").when(chosen.isNotNull(), "directory").alias("source"),
                        F.when(~has, F.col("x.above")).alias("inherited_from"))


def _split(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
