"""Licence notices in documents, by MinHash bands over text windows and exact containment.

Texts and templates are compared as five-word shingles of their letters and digits
in lower case.  Windows of six shingles, each overlapping the next by half, cover
the text; a template has one at every offset.  A window's smallest hashes under
``ROWS`` seeds make a band, and windows that agree in one of ``BANDS`` bands retrieve
the template.  What that guarantees:

* Windows with Jaccard similarity J meet with probability 1 - (1 - J**2)**4: 0.94
  when one shingle of the six differs, 1 when none does.
* A text that holds 80 % of a template's shingles holds eight of them in a row, since
  one changed, missing or added word breaks at least four.  Eight in a row cover a
  whole window wherever they stand, so such a template is always retrieved.
* Templates too short for eight in a row use windows of one shingle, whose smallest
  hash is its own under any seed.

What is retrieved counts only if the text around it contains at least 80 % of the
template's shingles.  Long templates are retrieved and compared in pieces, whose
shingles found are added up over the document.  Notices of related licences differ
in a word or a version, so of the notices retrieved at one place only the best counts.

All steps are Spark SQL expressions.  Long texts are searched in stretches, so that a
row stays small.  Only the templates are broadcast, whose number is fixed by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.llm.common import let

SHINGLE_WORDS = 5
STEP = 3  # shingles from one window of the text to the next
WINDOW = 2 * STEP
ROWS, BANDS = 2, 4
PIECE = 48  # most shingles of a template that are compared at once
STRETCH = 3000  # shingles of a text that are searched in one row; a multiple of STEP

# Licence, notice: the sentences by which texts commonly declare a licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to use,"
        " copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *[
        (
            license,
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General"
            " Public License as published by the Free Software Foundation",
        )
        for license, name, work in [
            ("AGPL", "Affero", "program"),
            ("LGPL", "Lesser", "program"),
            ("LGPL", "Lesser", "library"),
            ("LGPL", "Library", "library"),
        ]
    ],
]


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """A 64-bit hash for each shingle; none for a text shorter than one."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _smallest(hashes: Column, start: Column, count: int) -> Column:
    """The smallest of ``count`` hashes from ``start``, under each seed.

    Flipping a fixed choice of bits reorders random hashes; a seed is that choice.
    """
    seeds = [F.xxhash64(F.lit(seed)) for seed in range(ROWS * BANDS)]
    return let(
        F.slice(hashes, start + 1, count),
        lambda some: F.array(*[F.least(*[F.get(some, F.lit(k)).bitwiseXOR(seed) for k in range(count)]) for seed in seeds]),
    )


def _bands(smallest: list[Column]) -> Column:
    """The band values of a window made of parts with these smallest hashes."""

    def row(seed: int) -> Column:
        parts = [F.get(part, F.lit(seed)) for part in smallest]
        return F.least(*parts) if len(parts) > 1 else parts[0]

    return F.array(*[F.xxhash64(F.lit(band), *[row(band * ROWS + k) for k in range(ROWS)]) for band in range(BANDS)])


def _template_pieces(templates: DataFrame) -> DataFrame:
    """``notice, license, total, piece, h``: the shingles of each piece, pieces of even length."""
    whole = templates.select("notice", "license", let(_words(F.col("text")), _shingles).alias("all"))
    whole = whole.withColumn("pieces", F.ceil(F.size("all") / PIECE).cast("int")).withColumn("long", F.ceil(F.size("all") / F.col("pieces")).cast("int"))
    cut = whole.where("pieces > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    cut = cut.withColumn("h", F.slice("all", F.col("piece") * F.col("long") + 1, F.col("long"))).where(F.size("h") > 0)
    total = F.sum(F.size(F.array_distinct("h"))).over(Window.partitionBy("notice"))
    return cut.select("notice", "license", total.alias("total"), "pieces", "piece", "h")


def _template_values(pieces: DataFrame, containment: float) -> DataFrame:
    """``notice, piece, value``: the band values of every window, or the hashes of a short template."""
    short = F.ceil(F.size("h") * F.lit(containment)) < WINDOW + STEP - 1
    windows = pieces.where(~short).select("notice", "piece", "h", F.explode(F.sequence(F.lit(0), F.size("h") - WINDOW)).alias("at"))
    banded = windows.select("notice", "piece", F.explode(let(_smallest(F.col("h"), F.col("at"), WINDOW), lambda m: _bands([m]))).alias("value"))
    return banded.union(pieces.where(short).select("notice", "piece", F.explode("h"))).distinct()


def _places(hashes: Column, first: Column, values: list[int]) -> Column:
    """``at, value`` for each template value met from shingle ``first`` of a stretch on."""
    last = F.greatest(F.least(first + STRETCH, F.size(hashes)) - 1, first)

    def found(at: Column, some: Column) -> Column:
        return F.transform(F.filter(some, lambda v: v.isin(values)), lambda v: F.struct(at.alias("at"), v.alias("value")))

    singles = F.filter(F.sequence(first, last), lambda i: F.get(hashes, i).isin(values))
    singles = F.transform(singles, lambda i: F.struct(i.alias("at"), F.get(hashes, i).alias("value")))
    # One part more than the stretch has, for the window that reaches beyond it.
    parts = F.transform(F.sequence(first, last + STEP, F.lit(STEP)), lambda i: _smallest(hashes, i, STEP))
    windows = let(
        parts,
        lambda p: F.transform(
            F.sequence(F.lit(0), F.floor((last - first) / STEP).cast("int")),
            lambda j: found(first + j * STEP, _bands([F.get(p, j), F.get(p, j + 1)])),
        ),
    )
    return F.concat(singles, F.flatten(windows))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, start_word`` for each licence that a text declares.

    ``notices`` are pairs of a licence and a text that declares it, from a sentence to
    a whole licence.  ``containment`` is the share of the best matching one's shingles
    found, and ``start_word`` where the text around the first match begins to be
    compared.  Documents without a notice, and null or empty texts, give no row, so an
    empty table gives none; repeated rows of a document count once; other columns are
    ignored.  Notices shorter than five words can't be found and are refused.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "notice int, license string, text string")
    pieces = _template_pieces(templates)
    known = _template_values(pieces, containment)
    rows = known.collect()  # a few values for each word of the notices
    if len({r["notice"] for r in rows}) < len(notices):
        raise ValueError(f"a notice has fewer than {SHINGLE_WORDS} words")
    values = sorted({r["value"] for r in rows})
    reach = PIECE + WINDOW  # a multiple of STEP

    hashes = docs.select("doc_id", let(_words(F.col("text")), _shingles).alias("h"))
    # Outer, as Spark would otherwise compute each array twice, once to see whether it is empty.
    number = F.explode_outer(F.sequence(F.lit(0), F.floor(F.size("h") / STRETCH).cast("int")))
    stretches = hashes.select("doc_id", "h", number.alias("stretch")).withColumn("low", F.greatest(F.col("stretch") * STRETCH - reach, F.lit(0)))
    stretches = stretches.select(
        "doc_id", "low", (F.col("stretch") * STRETCH - F.col("low")).alias("first"), F.slice("h", F.col("low") + 1, STRETCH + 2 * reach).alias("h")
    )

    def around(hashes: Column, place: Column) -> Column:
        start = F.greatest(place["at"] - reach, F.lit(0))
        return F.struct(place["at"].alias("at"), place["value"].alias("value"), start.alias("start"), F.slice(hashes, start + 1, 2 * reach).alias("near"))

    spots = let(F.col("h"), lambda h: F.transform(_places(h, F.col("first"), values), lambda place: around(h, place)))
    spots = stretches.select("doc_id", "low", F.explode_outer(spots).alias("s")).select(
        "doc_id", (F.col("low") + F.col("s.at")).alias("at"), (F.col("low") + F.col("s.start")).alias("start"), "s.near", "s.value"
    )
    compared = spots.join(F.broadcast(known.join(pieces, ["notice", "piece"])), "value").select(
        "doc_id",
        "notice",
        "license",
        "total",
        "pieces",
        "piece",
        "at",
        "start",
        F.xxhash64("near").alias("around"),  # tells apart texts that share an id
        F.size(F.array_intersect("h", "near")).alias("found"),
    )
    share = F.col("found") / F.col("total")
    best = F.max(F.when(F.col("pieces") == 1, share)).over(Window.partitionBy("doc_id", "at", "around"))
    counted = compared.where((F.col("pieces") > 1) | (share >= containment)).withColumn("best", best)
    counted = counted.where((F.col("pieces") > 1) | (share == F.col("best")))
    by_piece = counted.groupBy("doc_id", "notice", "license", "total", "piece").agg(F.max("found").alias("found"), F.min("start").alias("start"))
    by_notice = by_piece.groupBy("doc_id", "notice", "license").agg(
        (F.sum("found") / F.first("total")).alias("containment"), F.min("start").alias("start")
    )
    return (
        by_notice.where(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").alias("start_word"))
    )
