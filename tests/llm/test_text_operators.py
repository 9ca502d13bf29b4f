"""Toxicity, personal data and near duplicates on small made-up texts."""

import random
import re
import time

import pytest
import xxhash

from harvestlake.llm.components import connected_components
from harvestlake.llm.personal_data import find_personal_data, mask, mask_personal_data, personal_spans, plain_spans
from harvestlake.llm.simhash import close_fingerprints, fingerprint_of, near_duplicate_groups
from harvestlake.llm.toxicity import learn_toxicity, score_toxicity

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_plain_spans_equal_a_direct_search():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "B", "@", "@", ".", ".", "-", "%", " ", "1", "25", "300", "é"]) for _ in range(30))
        found = plain_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


# Made-up identifiers; the card number is the usual test number.
DISGUISED = [
    ("write to jo.doe at mail dot example dot com today", "email", "jo.doe at mail dot example dot com"),
    ("jo (at) example [dot] com", "email", "jo (at) example [dot] com"),
    ("jo＠example.com", "email", "jo＠example.com"),
    ("jо@exаmple.com.", "email", "jо@exаmple.com"),
    ("call +1 five five five zero one two three four now", "phone", "+1 five five five zero one two three four"),
    ("card ４１１１ 1111 1111 1111!", "card", "４１１１ 1111 1111 1111"),
    ("host 10​.0.0.1 is up", "ip", "10​.0.0.1"),
]


@pytest.mark.parametrize(("text", "kind", "source"), DISGUISED)
def test_disguised_data_is_found_at_its_place_in_the_source(text, kind, source):
    base, spans = personal_spans(text)
    assert (kind, text.index(source), text.index(source) + len(source)) in spans
    assert set(base) <= set(spans)


@pytest.mark.parametrize("ending", "pl se jp br ru be dk pt me dev in it com".split())
def test_addresses_with_a_bare_at_are_found_under_any_usual_ending(ending):
    text = f"ask anna at firma dot {ending} today"  # a made-up address
    assert mask(text, personal_spans(text)[1]) == "ask [EMAIL] today"


def test_dots_in_prose_are_no_addresses():
    for text in ["Look at the dot on the map.", "Look at the dot in the middle.", "He aimed at a dot so small that he missed.",
                 "She stared at that dot to see it move.", "Look at the dot. It is red.", "We looked at one dot at a time."]:
        assert personal_spans(text) == ([], [])


CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_cards_and_phones_equal_a_direct_search():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice(["1", "44", "907", "12345678", "4111111111111111", " ", "-", "+", "(", ")", ".", "x"]) for _ in range(14))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found = plain_spans(text)
        assert [s[1:] for s in found if s[0] == "card"] == [
            m.span() for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        assert [s[1:] for s in found if s[0] == "phone"] == [m.span() for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_address_parts_may_be_padded():
    text = "1.2.3." + "0" * 500 + "1 and 0256.1.1.1 and 0255.00.1.000"
    assert plain_spans(text) == [("ip", 0, 507), ("ip", 527, 540)]


LONG = ["two apples " + "1 " * 500_000, "1" * 1_000_000 + " two", "two—" + "—" * 1_000_000 + "@a—b.com", "one two " * 125_000,
        "two " + "plus " * 200_000, "two " + "+1-" * 300_000, "a at b dot " * 90_000, "two" + " .-" * 330_000, "two 1.1" * 140_000]


@pytest.mark.parametrize("text", LONG, ids=range(len(LONG)))
def test_time_grows_with_the_length_of_a_text(text):
    began = time.perf_counter()
    personal_spans(text)
    assert time.perf_counter() - began < 20  # each takes a few seconds; comparing all places with each other would take hours


# Made-up identifiers, disguised only in part, with what masking leaves of the text.
PARTLY_DISGUISED = [
    ("write to maria.k\u043evac@example.com today", "write to [EMAIL] today"),
    ("call +49 30 1234 five six seven eight now", "call [PHONE] now"),
    ("jo@example.c\u043em and bo@example.com", "[EMAIL] and [EMAIL]"),
    ("write to jo@example.com\u2014and soon", "write to [EMAIL]\u2014and soon"),
]


@pytest.mark.parametrize(("text", "masked"), PARTLY_DISGUISED)
def test_partly_disguised_data_is_masked_whole(text, masked):
    base, spans = personal_spans(text)
    assert mask(text, spans) == masked and set(base) <= set(spans)


def test_prose_holds_no_personal_data():
    for text in ["Meet me at example.com at nine.", "One of the two dots is at the end. Three or four more follow.",
                 "Version 1.2.3 has 1234567890123456 rows", "a + b = 12", "He came at a dot of light", "", "@", "1" * 50_000]:
        assert personal_spans(text) == ([], [])


def test_personal_data_columns(spark):
    rows = [(1, "jo@example.com and +1 (555) 010-2030", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[1].spans == "email:0:14,phone:19:36" and (found[1].n_email, found[1].n_phone, found[1].n_ip) == (1, 1, 0)
    assert found[2].spans == "" and found[2].base_sha256 == found[3].base_sha256
    masked = docs.select("doc_id", mask_personal_data(docs.text).alias("text")).collect()
    assert sorted(((r.doc_id, r.text) for r in masked), key=str) == [(1, "[EMAIL] and [PHONE]"), (2, None), (3, ""), (3, "")]
    assert mask("abcdef", [("ip", 1, 4), ("card", 2, 5)]) == "a[IP]f"
    assert find_personal_data(docs.limit(0)).collect() == []


def direct_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition():
    rng = random.Random(7)
    for n in [0, 1, 2, 3, 4, 50, 400]:
        text = "".join(rng.choice(["Ab", "É", "c", "dd"]) + rng.choice([" ", "\t", "\n  "]) for _ in range(n))
        assert fingerprint_of(text) % (1 << 64) == direct_fingerprint(text)
    assert fingerprint_of(None) == 0


def test_only_ascii_letters_and_spaces_count_for_words():
    same = fingerprint_of("one two three É four")
    assert fingerprint_of("\x0bONE\ttwo\f\r\n Three É  FOUR\n") == same != fingerprint_of("one two three é four")
    # Made-up texts: separators and spaces beyond ASCII, and control characters, belong to a word.
    for text in ["a\x1cb c d e", "a\xa0b c d e", "a\u2003b c d e", "a\x85b c d e", "a\x00b c d e", "İ ẞ K Å ſ"]:
        assert fingerprint_of(text) % (1 << 64) == direct_fingerprint(text) != fingerprint_of("a b c d e") % (1 << 64)


def classes(pairs, nodes):
    """Least member of each node's component, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("most_bits", [0, 1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, most_bits):
    rng = random.Random(8)
    values = {rng.getrandbits(63) for _ in range(60)}
    for _ in range(8):  # clusters around a value, some with many members
        centre = rng.getrandbits(63)
        for _ in range(rng.choice([3, 10, 60])):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5))))
    values = sorted(values)
    close = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= most_bits]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "bits bigint"), most_bits)
    found = [(r.a, r.b) for r in links.collect()]
    assert classes(found, values) == classes(close, values)


def test_components_of_chains_stars_and_single_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(300, 340)]
    links = [*chain, *star, (7, 3), (3, 7), (9, 9)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for pair in links for n in pair} - {9}
    assert {r.node: r.component for r in found} == classes([p for p in links if p != (9, 9)], nodes)
    assert len(found) == len(nodes)


def test_near_duplicate_groups(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.upper()) for i, t in enumerate(texts[:5])]
    rows += [(200, ""), (201, None), (202, "  "), (203, texts[3] + " added"), (None, texts[4])]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    marks = {r[0]: direct_fingerprint(r[1] or "") for r in rows if r[0] is not None}
    close = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == classes(close, marks)
    assert {r.doc_id: r.fingerprint for r in found if r.doc_id is not None} == {i: f"{m:016x}" for i, m in marks.items()}
    assert [r.component_id for r in found if r.doc_id is None] == [4]


def test_toxic_texts_are_scored_above_others(spark):
    # Invented insults and an invented vocabulary.
    rng = random.Random(10)
    words, insults = [f"{a}{b}ing" for a in "bcdfglmn" for b in "aeiou"], ["grumwit", "snozzle", "blatherskite"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = rng.choices(words, k=40)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(40), rng.choice(insults))
        rows.append((i, " ".join(text), "x"))
        labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", "x")], "doc_id int, text string, score string")
    known = spark.createDataFrame([*labels[:400], (None, 1, 1), (5, None, None)], "doc_id int, quality int, toxic int")
    model = learn_toxicity(docs, known)
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [found[i].predicted == (i % 5 == 0) for i in range(400, 600)]
    assert sum(held_out) >= 196 and found[1000].predicted == 0 == found[1001].predicted
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 602


def test_labels_of_one_kind_give_a_constant_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id int, toxic int")
    assert {r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).collect()} == {0.0}
