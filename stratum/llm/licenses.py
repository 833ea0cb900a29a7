"""License notices in texts: MinHash retrieval of templates, then exact containment.

A notice of n five-word shingles is looked for in overlapping windows of n
shingles, each starting a quarter of a window after the last.  A window that
shares a fraction J of its shingles with the notice agrees with it in at
least one of ``BANDS`` MinHash values with probability 1 - (1 - J)^BANDS.  The
window nearest to a notice holds at least 7/8 of it, so J is at least 0.77 and
a complete notice is missed less than once in 10^10; one of which a fifth has
changed still has J above 0.5 and is missed less than once in 10^4.  Windows
that agree are checked against the notice shingle by shingle.

A window can only agree with a notice if it holds a shingle that is the
notice's minimum in some band.  Texts without any such shingle, which is
nearly all of them, are ruled out by that test alone.

A notice of fewer than five words, such as "All rights reserved", is one
shingle of that many words, and is looked for among the text's runs of the
same length.

Some licenses differ in one word or number.  A place counts as a notice only if
it also holds every telling word of it (``TELLING``) within some shingle.

Everything is a column expression; no step shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table

SHINGLE = 5
CONTAINMENT = 0.8
# What tells licenses with nearly the same notice apart: GNU General, Lesser or Affero, and version numbers.
TELLING = re.compile(r"\bGNU \w+|\bv?\d[\d.]*", re.IGNORECASE)
# One value per band.  Ordering hashes by their exclusive-or with a constant is a permutation of them.
BANDS = tuple((0x9E3779B97F4A7C15 * k + 0x5851F42D4C957F2D) % (1 << 64) - (1 << 63) for k in range(1, 17))


def _under(name: str) -> list[str]:
    """The usual one-line notices that put a work under a license."""
    return [f"{verb} under the {name}" for verb in ("Licensed", "Released", "Distributed")]


# Opening or characteristic sentences of common license notices, as their licenses print them.
_SENTENCES = {
    "Apache-2.0": [
        *_under("Apache License, Version 2.0"), *_under("Apache License 2.0"),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": [
        *_under("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    **{f"GPL-{version}.0": [
        f"This work is licensed under the GNU General Public License, version {version}",
        "GNU General Public License as published by the Free Software Foundation, either "
        f"version {version} of the License"] for version in (2, 3)},
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met", *_under("BSD License")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        *_under("ISC License")],
    "EPL-1.0": [f"made available under the terms of the Eclipse Public License {v}" for v in ("v1.0", "v. 1.0", "1.0")],
    "EPL-2.0": [f"made available under the terms of the Eclipse Public License {v}" for v in ("v2.0", "v. 2.0", "2.0")],
    "Unlicense": ["This is free and unencumbered software released into the public domain", *_under("Unlicense")],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely"],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"],
    "CC0-1.0": ["CC0 1.0", "under CC0", "under the CC0", "License: CC0", "CC0 license", "CC0 public domain",
                "creativecommons.org/publicdomain/zero/1.0"],
}
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
NOTICES = {
    **{name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in _SENTENCES.items()},
    **{f"CC-{short}-{version}": [f"CC {short} {version}", f"creativecommons.org/licenses/{short}/{version}",
                                 *(f"Creative Commons {name} {version}" for name in names)]
       for short, names in _CREATIVE_COMMONS.items() for version in ("4.0", "3.0", "2.5", "2.0")},
    "All-rights-reserved": ["All rights reserved"],
}


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body names it within lambdas."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words (runs of a-z and 0-9), in order."""
    return F.transform(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""), lambda w: F.xxhash64(w))


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hashes of every ``length`` consecutive words, in order; shorter texts have one."""
    return _once(words, lambda found: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(found) - length, F.lit(0))),
        lambda k: F.xxhash64(*(F.get(found, k + n) for n in range(length)))))


def window(found: Column, start: Column, length: Column) -> Column:
    """``length`` elements from ``start`` on, null beyond the end.  (``slice`` would copy the whole array.)"""
    return F.transform(F.sequence(start, start + length - 1), lambda k: F.get(found, k))


def minima(found: Column) -> Column:
    """The shingle that comes first in the order of each band."""
    def first(band: int) -> Column:
        return F.array_min(F.transform(found, lambda s: s.bitwiseXOR(F.lit(band)))).bitwiseXOR(F.lit(band))
    return F.array(*map(first, BANDS))


def _notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> list[tuple]:
    """(license, notice, words, length, runs, shingles, minima) of every notice, by the same expressions as for texts.

    ``length`` is the number of words in a shingle: five, or all words of a shorter notice.  ``runs`` are the
    shingles in order, repeated ones too.
    """
    rows = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts],
                                 "license STRING, notice STRING")
    rows = rows.withColumn("words", word_hashes(F.col("notice")))
    rows = rows.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
    # Hashes skip nulls, so a short notice's only shingle is the hash of its words alone.
    rows = rows.withColumn("runs", shingles(F.col("words"))).withColumn("shingles", F.array_distinct("runs"))
    return rows.withColumn("minima", minima(F.col("shingles"))).collect()


def _marks(notice: str, runs: list[int]) -> list[list[int]]:
    """For every telling phrase of a notice, the shingles that hold all of it."""
    split = lambda text: re.split("[^a-z0-9]+", text.lower())
    phrases = [(len(split(notice[:m.start()])) - 1, len([*filter(None, split(m.group()))]))
               for m in TELLING.finditer(notice)]
    return [runs[max(0, at + size - SHINGLE):at + 1] or runs[-1:] for at, size in phrases]


def license_notices(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """The license notices that every text holds, at least four fifths of their shingles and all telling words together.

    Returns one row per document and notice: doc_id, license, notice,
    containment (share of the notice's shingles found in one place, at the
    best place) and word (where in the text that place begins, counting from
    0).  Texts without a notice, empty and null texts among them, give no
    row; repeated rows repeat theirs.  A notice of fewer than five words must
    stand in the text whole.
    """
    known = _notice_table(documents.sparkSession, notices)
    long_array = lambda values: F.lit(list(values)).cast("array<bigint>")
    templates = F.array(*(F.struct(F.lit(row.license).alias("license"), F.lit(row.notice).alias("notice"),
                                   F.lit(row.length).alias("length"), long_array(row.shingles).alias("shingles"),
                                   long_array(row.minima).alias("minima"),
                                   F.array(*map(long_array, _marks(row.notice, row.runs)))
                                   .cast("array<array<bigint>>").alias("marks"))
                          for row in known))
    telling = {length: long_array({value for row in known if row.length == length for value in row.minima})
               for length in sorted({row.length for row in known})}
    phrases = [row.words for row in known if row.length < SHINGLE]

    def hits(words: Column) -> Column:
        """The minima that the text holds.  Short runs are formed only if all words of a short notice occur."""
        of = lambda length: F.array_intersect(shingles(words, length), telling[length])
        none = long_array([])
        short = [of(length) for length in telling if length < SHINGLE]
        return F.concat(of(SHINGLE) if SHINGLE in telling else none, F.when(
            _once(F.array_intersect(words, long_array({w for phrase in phrases for w in phrase})), lambda seen: F.exists(
                F.array(*map(long_array, phrases)), lambda phrase: F.size(F.array_except(phrase, seen)) == 0)),
            F.concat(*short)).otherwise(none) if short else none)

    texts = (table.texts(documents, id_column, text_column)
             .select("doc_id", word_hashes(F.col("text")).alias("words"))
             .select("doc_id", "words", _once(hits(F.col("words")), lambda held: F.when(F.size(held) > 0, F.filter(
                 templates, lambda t: F.arrays_overlap(t["minima"], held)))).alias("candidates")))
    by_length = F.coalesce(*(F.when(F.col("t.length") == length, shingles(F.col("words"), length)) for length in telling))
    pairs = (texts.select("doc_id", "words", F.explode_outer("candidates").alias("t")).where("t IS NOT NULL")
             .select("doc_id", "t", by_length.alias("found"))
             .withColumn("n", F.size("t.shingles")).withColumn("step", F.greatest((F.col("n") / 4).cast("int"), F.lit(1))))
    found, n, step = F.col("found"), F.col("n"), F.col("step")
    # Most windows hold none of the notice's minima, and then their own need not be worked out.
    agreeing = F.filter(F.sequence(F.lit(0), F.size("found") - 1, step), lambda k: F.arrays_overlap(
        window(found, k, n), F.col("t.minima")) & F.arrays_overlap(minima(window(found, k, n)), F.col("t.minima")))

    def place(k: Column) -> Column:
        """How much of the notice lies in the window at k and a step to either side, and where it begins."""
        begin = F.greatest(k - step, F.lit(0))
        return _once(window(found, begin, n + 2 * step), lambda region: F.struct(
            F.when(F.forall(F.col("t.marks"), lambda mark: F.arrays_overlap(mark, region)),
                   F.size(F.array_intersect(F.col("t.shingles"), region)) / n).otherwise(0.0).alias("containment"),
            # Negative, so that the largest struct is the earliest of the best places.
            F.array_max(F.transform(F.col("t.shingles"), lambda s: -F.when(
                F.array_contains(region, s), begin + F.array_position(region, s) - 1))).alias("before")))

    # As a generated column the best place is worked out once; a filter on an expression would repeat it.
    best = F.explode_outer(F.array(F.array_max(F.transform(agreeing, place)))).alias("best")
    return (pairs.select("doc_id", "t.license", "t.notice", best)
            .where(F.col("best.containment") >= CONTAINMENT)
            .select("doc_id", "license", "notice", "best.containment", (-F.col("best.before")).alias("word")))


def license_notices_from(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(table.read(spark, folder, "documents"))
