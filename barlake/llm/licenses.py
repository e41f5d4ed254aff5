"""Licence scans of source trees.

Every line and paragraph of a file, its opening comment and the file as a whole are compared
with notices, titles, headers and texts of known licences by the cosine of their TF-IDF vectors.
A file's licence is its best notice; a file without one inherits
that of the licence file in its nearest parent folder. All of it is joins and DataFrame
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by licence identifier, as files commonly state them.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version."
)
_GNU = {
    "GPL-1.0": ("program", "General Public License", "1", "1, February 1989"),
    "GPL-2.0": ("program", "General Public License", "2", "2, June 1991"),
    "GPL-3.0": ("program", "General Public License", "3", "3, 29 June 2007"),
    "LGPL-2.0": ("library", "Library General Public License", "2", "2, June 1991"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1", "2.1, February 1999"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3", "3, 29 June 2007"),
    "AGPL-3.0": ("program", "Affero General Public License", "3", "3, 19 November 2007"),
}
_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
    "THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAME = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
#: Titles, headers and whole texts of licences.
TEXTS = {name: [_GNU_HEADER.format(work=work, name=title, version=version), f"GNU {title} Version {dated}"] for name, (work, title, version, dated) in _GNU.items()} | {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": [_BSD + _AS_IS, _BSD],
    "BSD-3-Clause": [_BSD + _BSD_NAME + _AS_IS, _BSD + _BSD_NAME],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
KNOWN = {name: [*NOTICES.get(name, []), *TEXTS.get(name, []), f"SPDX-License-Identifier: {name}"] for name in sorted(NOTICES.keys() | TEXTS.keys())}
LICENCE_FILE = r"(?i)(^|/)(license|licence|copying)(\.[a-z]+)?$"
LEAST_COSINE = 0.8
_WORD = r"[^a-z0-9]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _WORD)), "")


def _passages(text: Column) -> Column:
    """A text's lines, paragraphs and opening comment, and the text itself. Lines of comment marks only part paragraphs; a tag's later identifiers and suffixes are left out."""
    tag = r"(?i)(SPDX-License-Identifier:[\s(]*[a-z0-9.]+(?:-(?!only|or-later)[a-z0-9.]+)*)[^\n]*"
    text = F.regexp_replace(text, tag, "$1")
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*($|#|//|/?\*|--|;|%)")), False)
    header = F.when(code > 1, F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(1)).cast("int")), "\n"))
    block = F.regexp_extract(text, r"(?s)^\s*(/\*.*?\*/|<!--.*?-->)", 1)
    parted = F.flatten(F.transform(F.array(text, block), lambda part: F.split(part, r"\n[^\p{L}\p{N}\n]*(?=\n)")))
    return F.array_distinct(F.array_compact(F.concat(lines, parted, F.array(header, block, text))))


def _rarity(notices: Column, total: int) -> Column:
    """Inverse document frequency; the 1 lets common words count too, so that one rare word is no notice."""
    return 1 + F.log((1.0 + total) / (notices + 0.0))


def notice_terms(spark: SparkSession, notices: dict[str, list[str]] = KNOWN) -> DataFrame:
    """``license``, ``notice``, ``term`` and the term's share of its notice's unit vector, ``weight``; with the term's ``idf``.

    The table is as small as the notices given.
    """
    rows = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts], "license string, notice string")
    total = sum(map(len, notices.values()))
    terms = rows.select("license", "notice", F.explode(_words(F.col("notice"))).alias("term"))
    idf = terms.groupBy("term").agg(_rarity(F.count("*"), total).alias("idf"))
    terms = terms.join(idf, "term")
    norm = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("norm"))
    return terms.join(norm, "notice").select("license", "notice", "term", "idf", (F.col("idf") / F.col("norm")).alias("weight"))


def stated_licenses(files: DataFrame, notices: dict[str, list[str]] = KNOWN, least: float = LEAST_COSINE) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of each file that has a passage at least this close to a notice.

    The closest passage decides, and of equal ones the first licence by name. Null texts state nothing.
    """
    spark = files.sparkSession
    terms = notice_terms(spark, notices)
    known = {r.term: r.idf for r in terms.select("term", "idf").distinct().collect()}
    unknown = 1 + math.log(1 + sum(map(len, notices.values())))
    vocabulary, squares = F.array(*map(F.lit, known)), F.create_map(*[F.lit(x) for term, idf in known.items() for x in (term, idf * idf)])

    lines = files.select("path", F.explode(_passages(F.col("text"))).alias("line")).select("path", _words(F.col("line")).alias("words"))
    lines = lines.withColumn("shared", F.array_intersect("words", vocabulary))
    both = F.aggregate("shared", F.lit(0.0), lambda total, term: total + squares[term])
    # Known words weigh no more than unknown ones, so their number alone rules out most passages.
    lines = lines.where((F.size("shared") > 0) & (F.size("shared") >= least**2 * F.size("words"))).withColumn("both", both)
    lines = lines.withColumn("square", F.col("both") + (F.size("words") - F.size("shared")) * unknown**2)
    # No notice can be closer than the part of a line that all notices together share with it.
    near = lines.where(F.col("both") >= least**2 * F.col("square")).select("path", "shared", "square").distinct()
    matched = near.select("path", "shared", "square", F.explode("shared").alias("term")).join(terms, "term")
    cosines = matched.groupBy("path", "shared", "square", "license", "notice").agg((F.sum(F.col("weight") * F.col("idf")) / F.sqrt("square")).alias("cosine"))
    best = cosines.where(F.col("cosine") >= least).groupBy("path").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "license")).alias("best"))
    return best.select("path", "best.license", (-F.col("best.far")).alias("cosine"))


def license_scan(files: DataFrame, notices: dict[str, list[str]] = KNOWN, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of each file of ``path``, ``text``, stated or inherited.

    Returns ``path``, ``license``, ``cosine`` of its own notice, and the folder it is ``inherited_from``; all null where
    neither the file nor a licence file above it states one. Paths separate folders by ``/``; rows of one path count
    as one file, and a null path has no folder.
    """
    stated = stated_licenses(files, notices, least)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    above = stated.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.min("license").alias("folder_license"))
    paths = files.select("path").distinct()
    steps = F.split(folder, "/")
    parents = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/")))
    inherited = paths.join(stated, "path", "left_anti").select("path", F.explode(F.array_distinct(parents)).alias("folder")).join(above, "folder")
    nearest = inherited.groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "folder_license")).alias("nearest"))
    found = paths.join(stated, "path", "left").join(nearest, "path", "left")
    return found.select("path", F.coalesce("license", "nearest.folder_license").alias("license"), "cosine", F.col("nearest.folder").alias("inherited_from"))
