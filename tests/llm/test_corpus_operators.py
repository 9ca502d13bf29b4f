"""Licences, source mix, shards and languages on small made-up texts."""

import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest

from harvestlake.llm.language import identify_languages, learn_languages
from harvestlake.llm.licences import TEMPLATES, scan_licences, template_bigrams
from harvestlake.llm.mixing import mix_sources, repeat_rows
from harvestlake.llm.sharding import stratified_shards

DOCS = "doc_id bigint, text string, source string"


def test_licence_notices_are_found_in_lines_and_paragraphs(spark):
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is\n"
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")
    rows = [(1, "Some prose.\nLicensed under the Apache License, version 2.0\nMore prose follows here.", "a"),
            (2, f"A poem\n\n{isc}\n\nThe end.", "a"), (3, None, None), (4, "", "a"), (5, "licensed to sell onions under a tree", "a"),
            (6, "Released under the MIT License.", "a"), (6, "Released under the MIT License.", "a"), (7, "......" * 5000, "a")]
    templates = [("ISC", isc), ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
    found = scan_licences(spark.createDataFrame(rows, DOCS), templates=templates).collect()
    assert sorted((r.doc_id, *r.licences) for r in found) == [
        (1, "Apache-2.0"), (2, "ISC"), (3,), (4,), (5,), (6, "MIT"), (6, "MIT"), (7,)]


def licences_of(spark, texts: list[str]) -> list[list[str]]:
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [r.licences for r in sorted(found, key=lambda r: r.doc_id)]


def test_licences_inside_larger_texts_are_found(spark):
    prose = " ".join(f"word{i} " for i in range(300))
    mit = next(body for name, body in TEMPLATES if name == "MIT" and "\n\n" in body)
    wrapped = "\n\n".join(textwrap.fill(p, 70) for p in mit.split("\n\n"))
    assert licences_of(spark, [
        f"{prose}\n\n{wrapped}\n\n{prose}",
        "Copyright 2020 A. Licensed under the Apache License, Version 2.0. See LICENSE for details.",
        f"{prose}. Licensed under the Apache\nLicense, Version 2.0. {prose}",
    ]) == [["MIT"], ["Apache-2.0"], ["Apache-2.0"]]


def test_a_licence_given_twice_is_found_as_a_whole(spark):
    template = "grant of rights to use copy and share this work with others under these terms"
    text = f"{template}\n\n{template}\n\n{template}"
    found = scan_licences(spark.createDataFrame([(1, text)], "doc_id int, text string"), templates=[("X", template)]).first()
    assert [n.unit for n in found.notices] == [template] * 3 + [text]


def test_sibling_licences_are_told_apart(spark):
    cc = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    gnu = {"GPL-2.0": "General Public License, version 2", "GPL-3.0": "General Public License, version 3",
           "LGPL-2.1": "Lesser General Public License, version 2.1", "LGPL-3.0": "Lesser General Public License, version 3",
           "AGPL-3.0": "Affero General Public License, version 3"}
    cases = [(f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {v} 4.0 International License.") for k, v in cc.items()]
    cases += [(f"CC-{k}-{v}", f"Licensed under CC {k} {v}.") for k in cc for v in ("3.0", "4.0")]
    cases += [(k, f"This work is licensed under the GNU {v}.") for k, v in gnu.items()]
    cases += [(k, f"Licensed under {k}.") for k in gnu]
    cases += [(k, f"SPDX-License-Identifier: {k}{end}") for k in gnu for end in ("", "-only", "-or-later")]
    cases += [(k, f"// SPDX-License-Identifier: {k}") for k in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "Apache-2.0")]
    # Cut by a line's end, the first line alone would be nearest to another licence.
    cases += [("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License."),
              ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public\nLicense, version 2.1.")]
    found = licences_of(spark, [text for _, text in cases])
    assert [(text, f) for (name, text), f in zip(cases, found) if f != [name]] == []
    assert licences_of(spark, ["This project is licensed under the terms of the Onion license."]) == [[]]  # a made-up licence


def test_dice_equals_its_definition(spark):
    rng = random.Random(4)
    template = "grant of rights to use copy and share this work with others under these terms"
    units = []
    for _ in range(60):  # made-up variants of the template
        words = template.split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(["use", "of", "rights", "and", "sale"])
        units.append(" ".join(words[rng.randrange(4):]))
    docs = spark.createDataFrame([(i, u, "s") for i, u in enumerate(units)], DOCS)
    found = {r.doc_id: [n.dice for n in r.notices] for r in scan_licences(docs, templates=[("X", template)], threshold=0.6).collect()}
    own = set(template_bigrams(template))
    for i, unit in enumerate(units):
        grams = set(template_bigrams(unit))
        dice = 2 * len(own & grams) / (len(own) + len(grams))
        assert found[i] == ([pytest.approx(dice)] if dice >= 0.6 else [])


def expected_targets(sizes: dict, share: float = 1.5) -> dict:
    """Fill the sources up little by little: the plain meaning of the weights and caps."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, level * weight[s]) for s in names}
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_every_source_meets_its_target(spark):
    rng = random.Random(1)
    sources = ["big"] * 5 + ["a", "b", "é", None]
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(sources)) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7), keep=["doc_id"]).collect()
    assert {r.doc_id: r.taken for r in mixed} == {r.doc_id: r.taken for r in again} and len(mixed) == 6000
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        assert r.size == len(r.text.split()) and r.taken == r.size * r.copies and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    expected = expected_targets(sizes)
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - targets[source]) <= 40


def test_the_mix_handles_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "one two", None), (3, "one two", None), (None, "x\ty z", "b")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as size", "'x' as key")
    mixed = mix_sources(docs).collect()
    assert sorted(r.size for r in mixed) == [0, 0, 2, 2, 2] and all(r.key == "x" for r in mixed)
    assert mix_sources(docs.limit(0)).collect() == []
    copies = repeat_rows(mix_sources(docs), ["doc_id"]).count()
    assert copies == sum(r.copies for r in mixed)


def test_shards_are_even_gapless_and_alike(spark):
    rng = random.Random(2)
    rows = [(i, "t", rng.choice(["big"] * 4 + ["a", "b", None])) for i in range(2003)] + [(7, "t", "a")] * 3
    dealt = stratified_shards(spark.createDataFrame(rows, DOCS).repartition(5), 8).collect()
    assert len(dealt) == len(rows)
    slots, mixture, total = defaultdict(list), defaultdict(Counter), Counter(r[2] for r in rows)
    for r in dealt:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for shard in mixture.values():
        assert all(abs(shard[source] - n / 8) <= 2 for source, n in total.items())


def test_fewer_rows_than_shards_and_none_at_all(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", None)], DOCS)
    assert sorted(r.slot for r in stratified_shards(docs, 24).collect()) == [0, 0]
    assert stratified_shards(docs.limit(0), 24).collect() == []


WORDS = {
    "en": "the onions and carrots were sent with that order which then had been paid there".split(),
    "de": "die zwiebeln und karotten wurden mit der bestellung geschickt welche nicht bezahlt war".split(),
    "fr": "les oignons et les carottes étaient envoyés avec cette commande qui était déjà payée".split(),
}


def test_languages_are_told_apart_and_mixtures_seen(spark):
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    train = [(i, text(lang, 60), lang) for i, lang in enumerate(list(WORDS) * 20)] + [(99, None, "en"), (98, "text", None)]
    names, logs = learn_languages(spark.createDataFrame(train, "doc_id int, text string, lang string"))
    assert names == ["de", "en", "fr"]
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(WORDS) * 20)]
    rows += [(100, text("en", 300) + "\n" + text("de", 120), "mixed"), (101, None, "und"), (102, "12 !?", "und"), (103, "", "und")]
    found = identify_languages(spark.createDataFrame(rows, "doc_id int, text string, score string"), names, logs).collect()
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == lang for i, _, lang in rows if lang != "mixed")
    assert set(by_id[100].languages) == {"en", "de"} and 0.55 < by_id[100].languages["en"] < 0.9
    assert all(set(by_id[i].languages) == {lang} for i, _, lang in rows[:60]) and by_id[101].score == 0


def test_nothing_to_learn_from_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id int, text string, lang string")
    assert identify_languages(docs, *learn_languages(docs)).first().lang_pred == "und"


def test_crc_folds_match_zlib(spark):
    from harvestlake.llm.jobs import fold

    ids = spark.range(50)
    found = ids.select("id", fold(ids.id, 4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 4 for r in found)


def test_word_counts_follow_ascii_white_space(spark):
    from harvestlake.llm.mixing import word_count

    texts = ["a b", " \t\n\x0b\f\r", "a b c", "🙂 é", "a\x1cb"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(word_count(docs.text)).collect()]
    assert found == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
