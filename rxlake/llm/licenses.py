"""Finding licence notices: known sentences in a known order.

Texts are cut into sentences and normalised; a sentence that belongs to a licence becomes its
number.  A licence is found where the numbers of its rule follow one another.  Everything is
expressed in DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.tables import read_table


def _or_later(name: str, title: str, version: str) -> list[tuple[str, tuple[str, ...]]]:
    """The notice of a GNU licence, with either mark before the version."""
    return [(f"{name}-or-later", (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation{mark} either version {version} of the "
        "License, or (at your option) any later version",
    )) for mark in ",;"]


def _one_version(name: str, title: str, version: str) -> list[tuple[str, tuple[str, ...]]]:
    """Notices of a GNU licence that leave no later version open."""
    terms = f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {title}"
    return [(f"{name}-only", (f"{terms}{wording}",)) for wording in (
        f" version {version} as published by the Free Software Foundation",
        f", version {version}, as published by the Free Software Foundation",
        f" as published by the Free Software Foundation; version {version} of the License",
        f" as published by the Free Software Foundation, version {version} of the License")]


_BSD = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
)

#: Identifiers that may follow an SPDX tag.  GNU ones without a suffix leave open whether later
#: versions apply.
_TAGGED = (
    "0BSD", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
    "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
    "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0",
    "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Rules: licence name and the sentences of a notice, in order.  A licence may have several.
RULES: Sequence[tuple[str, tuple[str, ...]]] = (
    ("Apache-2.0", ("Licensed under the Apache License, Version 2.0",)),
    # the address mostly stands in a paragraph of its own
    *(("Apache-2.0", (
        'Licensed under the Apache License, Version 2.0 (the "License")',
        "you may not use this file except in compliance with the License",
        f"You may obtain a copy of the License at{gap}{scheme}://www.apache.org/licenses/LICENSE-2.0",
    )) for gap in (" ", "\n\n") for scheme in ("http", "https")),
    ("MIT", ("Released under the MIT License",)),
    ("MIT", ("Licensed under the MIT License",)),
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    )),
    ("GPL-3.0", ("This work is licensed under the GNU General Public License, version 3",)),
    *_or_later("GPL-3.0", "General Public License", "3"),
    *_or_later("GPL-2.0", "General Public License", "2"),
    *_or_later("LGPL-3.0", "Lesser General Public License", "3"),
    *_or_later("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_or_later("LGPL-2.0", "Library General Public License", "2"),
    *_or_later("AGPL-3.0", "Affero General Public License", "3"),
    *_one_version("GPL-2.0", "General Public License", "2"),
    *_one_version("GPL-3.0", "General Public License", "3"),
    *_one_version("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", (
        *_BSD,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    )),
    ("BSD-3-Clause", (
        *_BSD,
        "The name of the author may not be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    )),
    ("BSD-4-Clause", (
        *_BSD,
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    )),
    *(("ISC", (
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    )) for both in ("and/or", "and")),
    ("CC-BY-4.0", ("Licensed under CC BY 4.0",)),
    ("CC-BY-SA-4.0", ("Licensed under CC BY-SA 4.0",)),
    ("CC-BY-NC-4.0", ("Licensed under CC BY-NC 4.0",)),
    ("CC-BY-4.0", ("This work is licensed under a Creative Commons Attribution 4.0 International License",)),
    ("CC0-1.0", ("This work is dedicated to the public domain under CC0 1.0",)),
    *(("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        f"{scheme}://mozilla.org/MPL/2.0/",
    )) for scheme in ("http", "https")),
    *((f"EPL-{number}", (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        f"License {version} which {place}",
    )) for number, version, place in (
        ("2.0", "2.0", "is available at https://www.eclipse.org/legal/epl-2.0/"),
        ("2.0", "v2.0", "accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html"),
        ("1.0", "v1.0", "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"))),
    ("Unlicense", (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    )),
    ("Zlib", (
        "This software is provided 'as-is', without any express or implied warranty",
        "In no event will the authors be held liable for any damages arising from the use of this software",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    )),
    ("BSL-1.0", ("Distributed under the Boost Software License, Version 1.0",)),
    *((name, (f"SPDX-License-Identifier: {name}",)) for name in _TAGGED),
    ("all-rights-reserved", ("All rights reserved",)),
)

#: A sentence ends at ``. ! ? ; :`` before white space, or at a line without letters and digits,
#: such as a blank one or the empty line of a comment; other line breaks are only wrapping.
#: The dot of a company's ``Inc.`` in the middle of a clause ends nothing.  An SPDX tag ends with its line;
#: looking back for the tag is slow, so the pattern does it at line breaks only.
_SENTENCE_END = r"\n(?<=SPDX-License-Identifier: [^\n]{1,99}\n)|[.!?;:]+(?=\s|$)(?![^\p{L}\p{N}]+nor\s)\s*|\n[^\p{L}\p{N}\n]*\n[^\p{L}\p{N}]*"
#: A piece with fewer than two letters only numbers a clause, as in ``2.`` or ``b.``
_WORDING = r"\p{L}\P{L}*\p{L}"
#: What normalising takes for one blank: a clause's number in brackets, and all that is not a
#: letter, a digit or a dot inside a number.
_NOISE = r"^[^\p{L}\p{N}]*\p{N}+\)|[^\p{L}\p{N}.]+|\.(?!\p{N})"
#: Normalised wording in which each project puts its own name, and what stands for all of them.
_OWN_NAMES = (
    (r"^.+ is free software$", "this program is free software"),
    (r"^neither the names? of .+ nor the names of (its|their) contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
)


def _normalised(sentence: F.Column) -> F.Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), _NOISE, " "))
    for wording, common in _OWN_NAMES:
        plain = F.regexp_replace(plain, wording, common)
    return plain


def _sentences(text: F.Column) -> F.Column:
    return F.filter(F.split(text, _SENTENCE_END), lambda piece: piece.rlike(_WORDING))


def _steps(spark, rules: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """``sentence, rule, license, step, steps``: the rules' sentences, cut and normalised as texts are."""
    listed = spark.createDataFrame(
        [(number, name, list(sentences)) for number, (name, sentences) in enumerate(rules)],
        "rule int, license string, parts array<string>")
    cut = F.transform(F.flatten(F.transform("parts", _sentences)), _normalised)
    return (listed.withColumn("parts", cut)
            .select("rule", "license", F.size("parts").alias("steps"), F.posexplode("parts").alias("step", "sentence")))


def license_notices(docs: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Licence notices in ``docs(doc_id, text)``: ``doc_id, license, notices, first_sentence``.

    One row per document and licence it carries; ``notices`` counts the places, and
    ``first_sentence`` is the number of the sentence (from 0) where the first one begins.
    Letter case, punctuation, line wrapping and the numbers of clauses do not matter.  Of notices
    that begin at the same sentence the longest counts.  Documents without a notice,
    null and empty texts give no row; rows that repeat a doc_id count as one document.
    """
    steps = _steps(docs.sparkSession, rules)
    # a notice may also stand below a line that ends without a mark
    last_line = F.substring_index("piece", "\n", -1)
    found = (docs.select("doc_id", F.posexplode(_sentences(F.col("text"))).alias("at", "piece"))
             .select("doc_id", "at", F.explode(F.array_distinct(F.array("piece", last_line))).alias("sentence"))
             .select("doc_id", "at", _normalised(F.col("sentence")).alias("sentence"))
             .join(F.broadcast(steps), "sentence"))
    # the steps of one notice all lie equally far from its beginning
    begun = (found.groupBy("doc_id", "license", "rule", "steps", (F.col("at") - F.col("step")).alias("begin"))
             .agg(F.countDistinct("step").alias("seen")).where("seen = steps")
             .withColumn("longest", F.max("steps").over(Window.partitionBy("doc_id", "begin"))).where("steps = longest"))
    return (begun.groupBy("doc_id", "license")
            .agg(F.countDistinct("begin").alias("notices"), F.min("begin").alias("first_sentence")))


def documents_with_licenses(spark, folder: str) -> DataFrame:
    """Licence notices in the documents of a table folder."""
    return license_notices(read_table(spark, folder, "documents"))
