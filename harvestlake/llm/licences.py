"""Scan documents for licence notices and licence texts.

A unit of text (a line, a sentence, a paragraph, or the whole document) is
compared with licence templates by the Dice coefficient of their sets of word
bigrams. With sets of sizes a and b the coefficient can't exceed
2 min(a, b) / (a + b), so a template is only compared with units whose size lies
within the bounds that its own size and the threshold allow.

A match must also share a certain part of the template's bigrams. So for each
template a few words are chosen that it can't do without, and only units that
hold one of them are compared; most texts hold none and are not even split.

Everything is one projection of built-in functions: no shuffle, no join, and
each document is read once.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences that authors put a licence's name in.
_FRAMES = ["Licensed under {}.", "Released under {}.", "This project is licensed under the terms of {}.", "This work is licensed under {}."]
_CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]


def _sibling_notices() -> list[tuple[str, str]]:
    """Notices of licences whose names differ in a word or a number, so that each is nearest to its own."""
    names = [("MIT", "the MIT License"), ("ISC", "the ISC License"),
             # Sentences with other names are nearest to these, and name no known licence.
             ("", ""), ("", "the"), ("", "the license"),
             *[(f"Apache-{v}", f"the Apache License, Version {v}") for v in ("1.0", "1.1", "2.0")],
             *[(f"MPL-{v}", f"the Mozilla Public License, version {v}") for v in ("1.0", "1.1", "2.0")],
             *[(f"BSD-{n}-Clause", name) for n in (2, 3) for name in (f"the BSD {n}-Clause License", f"the {n}-Clause BSD License")]]
    spdx = ["MIT", "ISC", "Apache-1.0", "Apache-1.1", "Apache-2.0", "MPL-1.0", "MPL-1.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"]
    texts = []
    for kind, words in _CC_KINDS.items():
        for version, scope in _CC_VERSIONS.items():
            licence = f"CC-{kind}-{version}"
            names += [(licence, f"CC {kind} {version}"), (licence, f"a Creative Commons {words} {version} {scope} License")]
            spdx.append(licence)
    for short, words, version in _GNU:
        licence, number = f"{short}-{version}", version.removesuffix(".0")
        for v in dict.fromkeys([number, version, f"v{number}"]):
            names += [(licence, f"the GNU {words} Public License, version {v}"), (licence, f"the GNU {short}, version {v}"),
                      (licence, f"the {short}, version {v}")]
            names += [(licence, f"the GNU {words} Public License {v}"), (licence, f"the GNU {short} {v}"), (licence, f"the {short} {v}")]
        names += [(licence, f"the {short}v{number}"), (licence, f"{short}-{version}")]
        texts += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
        texts += [(licence, f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {words} "
                            f"Public License as published by the Free Software Foundation, either version {number} of the License, or "
                            "(at your option) any later version.") for thing in ("program", "library")]
    texts += [(licence, f"SPDX-License-Identifier: {licence}") for licence in spdx]
    return texts + [(licence, frame.format(name)) for licence, name in names for frame in _FRAMES]


# Short notices as authors write them, and two complete licence texts; (licence id, text).
TEMPLATES: list[tuple[str, str]] = [
    *_sibling_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:\n\n"
            "The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
            "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
            "OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
            "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR "
            "BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
            "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
            "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
]
THRESHOLD = 0.8


# Words are runs of letters and digits, with dots kept between them (as in 2.0).
_WORD = "[A-Za-z0-9]+(?:[.][A-Za-z0-9]+)*"
_BLANK_LINE = r"\r?\n[ \t]*\r?\n"
# The space between two sentences; "v. 2.0" is one version.
_SENTENCE_END = r"(?<=[.!?;])(?<!\b[vV]\.)(?<!\b[vV]er\.)\s+"
_COMMON_WORDS = frozenset("a all an and any as at be by for from in is it may not of on or other shall terms that the this to under "
                          "use with without work".split())
_NOTICES = "array<struct<licence:string,dice:double,unit:string>>"


def template_bigrams(text: str) -> list[str]:
    """A template's distinct word bigrams, by the rule that documents follow too."""
    words = re.findall(_WORD, text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _needed_words(templates: list[list[str]], threshold: float) -> list[str]:
    """Words of which every text that matches a template holds at least one.

    A match lacks at most (2 - 2t) / (2 - t) of a template's bigrams, for a
    threshold t. Words that stand in more of them can't all be missing.
    """
    needed: set[str] = set()
    shared = Counter(w for own in templates for w in {w for gram in own for w in gram.split()})
    for own in templates:
        left, spare = list(own), len(own) * (2 - 2 * threshold) / (2 - threshold) + 1e-9
        words = sorted({w for gram in own for w in gram.split()}, key=lambda w: (w not in needed, w in _COMMON_WORDS or len(w) < 2, -shared[w], -len(w), w))
        for word in words:
            if len(own) - len(left) > spare:
                break
            needed.add(word)
            left = [gram for gram in left if word not in gram.split()]
    return sorted(w for w in needed if not any(o != w and o in w for o in needed))


def _template_table(known: list[tuple[str, list[str]]], threshold: float) -> Column:
    """The templates as one constant: licence, bigrams, and the sizes that a match can have."""
    def quoted(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return F.expr("array(" + ",".join(
        f"named_struct('licence',{quoted(name)},'grams',array({','.join(map(quoted, own))}),"
        f"'low',{len(own) * threshold / (2 - threshold) - 1e-9:.12f}D,'high',{len(own) * (2 - threshold) / threshold + 1e-9:.12f}D)"
        for name, own in known) + ")")


def licence_notices(text: Column, templates: list[tuple[str, str]] | None = None,
                    threshold: float = THRESHOLD) -> Column:
    """The licence notices of a text: an array of (licence, dice, unit), the best template for each unit.

    ``templates`` become part of the plan; each paragraph of a template counts
    as a template too. Units are the text's lines, the sentences of lines that
    hold several, its paragraphs of several lines, the sentences in these that
    run over a line's end, and the text as a whole if it has several paragraphs,
    in that order. A piece of a sentence yields to the whole sentence if that
    fits another licence at least as well. A null text gives an empty array.
    Between templates of equal score the greater licence id is taken; a template
    with an empty id stands for texts that name no known licence.
    """
    parts = [(name, part) for name, body in (TEMPLATES if templates is None else templates)
             for part in dict.fromkeys([body, *re.split(_BLANK_LINE, body)])]
    known = [(name, own) for name, part in parts if (own := template_bigrams(part))]
    if not known:
        return F.array().cast(_NOTICES)
    table, needed = _template_table(known, threshold), _needed_words([own for _, own in known], threshold)

    def may_match(unit: Column) -> Column:
        """Whether a unit holds a needed word; a one-element array makes it lower case once."""
        return F.exists(F.array(F.lower(unit)), lambda u: reduce(Column.__or__, [F.contains(u, F.lit(w)) for w in needed]))

    def best(grams: Column) -> Column:
        fitting = F.filter(table, lambda t: F.size(grams).between(t["low"], t["high"]))
        return F.array_max(F.transform(fitting, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(grams, t["grams"])) / (F.size(grams) + F.size(t["grams"]))).alias("dice"),
            t["licence"].alias("licence"))))

    def bigrams(unit: Column) -> Column:
        words = F.regexp_extract_all(F.lower(unit), F.lit(_WORD), F.lit(0))
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat(a, F.lit(" "), b)))

    def sentences(units: Column) -> Column:
        """The sentences of all units that hold several."""
        return F.flatten(F.filter(F.transform(units, lambda u: F.split(F.trim(u), _SENTENCE_END)), lambda s: F.size(s) > 1))

    def is_wrapped_sentence(unit: Column) -> Column:
        return F.contains(unit, F.lit("\n")) & ~unit.rlike(_SENTENCE_END + r"\S")

    lines = F.filter(F.split(text, r"\r?\n"), may_match)
    paragraphs = F.filter(F.split(text, _BLANK_LINE), lambda p: F.contains(p, F.lit("\n")) & may_match(p))
    wrapped = F.filter(sentences(paragraphs), lambda s: F.contains(s, F.lit("\n")))
    whole = F.when(text.rlike(_BLANK_LINE), F.array(text)).otherwise(F.array().cast("array<string>"))
    units = F.filter(F.concat(lines, sentences(lines), paragraphs, wrapped, whole), may_match)
    # A one-element transform names the bigrams once, so that they are not built again for each template.
    found = F.transform(units, lambda u: F.struct(
        F.element_at(F.transform(F.array(bigrams(u)), best), 1).alias("best"), F.trim(u).alias("unit")))
    found = F.transform(F.filter(found, lambda m: m["best"]["dice"] >= threshold), lambda m: F.struct(
        m["best"]["licence"].alias("licence"), m["best"]["dice"].alias("dice"), m["unit"].alias("unit")))
    # The same for the matches, which are compared with each other.
    found = F.flatten(F.transform(F.array(found), lambda all_: F.filter(all_, lambda m: (m["licence"] != "") & ~F.exists(
        all_, lambda o: (o["licence"] != m["licence"]) & (o["dice"] >= m["dice"]) & (o["unit"] != m["unit"])
        & F.contains(o["unit"], m["unit"]) & is_wrapped_sentence(o["unit"])))))
    return F.when(may_match(text), found).otherwise(F.array().cast(_NOTICES))


def scan_licences(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` with ``notices`` and ``licences`` added (same-named columns are replaced).

    ``notices`` lists each unit that matches a template; ``licences`` holds the
    distinct licence ids in ascending order, none for a null or empty text.
    """
    found = docs.withColumn("notices", licence_notices(docs[text], templates, threshold))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.col("notices.licence"))))
