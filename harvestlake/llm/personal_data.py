"""Find and mask personal data, also where it is disguised.

Identifiers are found twice: in the text as it stands, and in a plain form of it
in which look-alike characters, spelled digits and "at"/"dot" disguises are
undone. Every piece of the plain form remembers the characters it was made from,
so what is found there is reported at its place in the source text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]  # kind, start and end (exclusive) in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is consumed whole whether or not an address follows, which keeps the search linear.
_ADDRESS = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """The identifiers that a text shows undisguised, by kind and then start."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if "." in text:
        for m in _ADDRESS.finditer(text):
            if m[1] and all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


# Letters of other alphabets that look like Latin ones, each with its Latin twin.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοｌ", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXol"))
# Characters that print nothing or only join.
INVISIBLE = "­​‌‍⁠﻿"
DASHES_AND_DOTS = {"‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "․": ".", "。": ".", " ": " ", " ": " "}
SPELLED_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                  "seven": "7", "eight": "8", "nine": "9"}


@lru_cache(maxsize=1)
def _plain_characters() -> dict[str, str]:
    """Each disguised character's plain form: look-alikes, full-width forms, and digits of other scripts."""
    table = {**LOOKALIKES, **DASHES_AND_DOTS, **dict.fromkeys(INVISIBLE, "")}
    table |= {chr(c + 0xFEE0): chr(c) for c in range(33, 127)}
    digits = map(chr, [*range(0x660, 0x1100), *range(0x1D7CE, 0x1D800)])
    return table | {c: str(unicodedata.decimal(c)) for c in digits if unicodedata.decimal(c, None) is not None}


@lru_cache(maxsize=1)
def _disguised_character() -> re.Pattern:
    return re.compile("[" + "".join(map(re.escape, _plain_characters())) + "]")


_NUMBER = "|".join(SPELLED_DIGITS)
# A spelled digit and two more digits, spelled or written; single words stay words.
_SPELLED_RUN = re.compile(rf"(?i)(?<![a-z])(?:{_NUMBER})(?:[ .-]++(?:{_NUMBER}|dot|point|[0-9]++)(?![a-z])){{2,}}")
# What may stand between "plus" and a spelled digit: written digits.
_AFTER_PLUS = re.compile(r"[ -]+(?:[0-9+() .-]*[0-9][ -]*)?")
_SPELLED = re.compile(rf"(?i)(?<![a-z])({_NUMBER}|plus|dot|point)(?![a-z])")
_LABEL = r"[A-Za-z0-9-]+"
_AT_MARK, _DOT_MARK = r"\s?[(\[{<]\s?(?:at|@)\s?[)\]}>]\s?", r"\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?"
# All country endings, and the common general ones.
_COUNTRIES = """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd
    cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge
    gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki
    km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my
    mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se
    sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz
    va vc ve vg vi vn vu wf ws ye yt za zm zw"""
_GENERAL = """
    com org net edu gov mil int arpa info biz name pro aero coop museum jobs mobi travel tel cat asia post xxx example
    test invalid localhost local dev app page xyz online site website web shop store tech cloud blog email mail club live
    life news world media digital agency studio design group team company solutions services systems software network
    zone space top vip icu link wiki berlin hamburg koeln cologne bayern wien paris london amsterdam nyc tokyo gmbh
    ltd inc llc bank finance health care academy school university science foundation ngo ong law legal consulting"""
_ENDINGS = "|".join([*_COUNTRIES.split(), *_GENERAL.split(), "xn--[a-z0-9-]+"])
# "Look at the dot in the middle": after an article and "dot", an ending that is also a word is that word.
_ENDING_WORDS = "am|as|at|be|by|do|in|is|it|me|my|no|so|to|us|name|post|live|online|page|top|link"
_PROSE_DOT = rf"(?:the|an?|this|that|each|every|another|any|some|one)\sdot\s(?:{_ENDING_WORDS})\b"
# A bare "at" is a disguise only if a disguised dot and a usual ending follow; "meet at example.com" is prose.
_DISGUISED_MAIL = re.compile(
    rf"(?i)(?P<at>{_AT_MARK}|\s@\s?|@\s)(?={_LABEL}(?:(?:{_DOT_MARK}|\sdot\s|\.){_LABEL})+)"
    rf"|(?P<word>\sat\s)(?!{_PROSE_DOT})(?={_LABEL}(?:\.{_LABEL})*(?:{_DOT_MARK}|\sdot\s)(?:{_LABEL}(?:{_DOT_MARK}|\sdot\s|\.))*(?:{_ENDINGS})\b)"
    rf"|(?P<dot>(?<=[A-Za-z0-9])(?:{_DOT_MARK}|\sdot\s)(?={_LABEL}))|@(?={_LABEL}(?:{_DOT_MARK}|\sdot\s))")
_DIGIT_WORDS = ("zero", "two", "three", "four", "five", "six", "seven", "eight", "nine")


class Rewritten:
    """A text in which some stretches were replaced, with the way back to the source."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources, self.changed = [0], [(0, len(text), True)], False

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace stretches (start, end, new text), given in order and without overlaps."""
        if not edits:
            return
        out, starts, sources, at, length = [], [], [], 0, 0

        def keep(start: int, end: int) -> None:
            nonlocal length
            i = bisect_right(self.starts, start) - 1
            while start < end:
                stop = min(end, self.starts[i + 1]) if i + 1 < len(self.starts) else end
                source, last, same = self.sources[i]
                starts.append(length)
                sources.append((source + start - self.starts[i], source + stop - self.starts[i], True) if same else (source, last, False))
                out.append(self.text[start:stop])
                length += stop - start
                start, i = stop, i + 1

        for start, end, new in edits:
            keep(at, start)
            if new:
                starts.append(length)
                sources.append((self.source(start, end)[0], self.source(start, end)[1], False))
                out.append(new)
                length += len(new)
            at = end
        keep(at, len(self.text))
        self.text, self.starts, self.sources, self.changed = "".join(out), starts or [0], sources or [(0, 0, True)], True

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the source text that the stretch from start to end was made from."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first, last = self.sources[i], self.sources[j]
        return (first[0] + start - self.starts[i] if first[2] else first[0],
                last[0] + end - self.starts[j] if last[2] else last[1])


def _with_plus(text: str, after: int, start: int) -> int:
    """Where a number begins whose spelled digits begin at ``start``: at the "plus" before it, if there is one."""
    before = text[after:start]
    head = before.rstrip("0123456789+() .-")
    word = len(head) - 4
    if head[-4:].lower() == "plus" and not (word and head[word - 1].isalpha()) and _AFTER_PLUS.fullmatch(before, len(head)):
        return after + word
    return start


def undisguise(text: str) -> Rewritten:
    """The plain form of a text: characters first, then spelled digits, then at and dot."""
    plain = Rewritten(text)
    if not text.isascii():
        table = _plain_characters()
        plain.replace([(m.start(), m.end(), table[m[0]]) for m in _disguised_character().finditer(text)])
    lower = plain.text.lower()
    if any(word in lower for word in _DIGIT_WORDS):
        values = SPELLED_DIGITS | {"plus": "+", "dot": ".", "point": "."}
        edits = []
        last = 0
        for run in _SPELLED_RUN.finditer(plain.text):
            for m in _SPELLED.finditer(plain.text, _with_plus(plain.text, last, run.start()), run.end()):
                value = values[m[1].lower()]
                # No spaces around a spelled dot or after a plus, so that addresses and numbers connect.
                start = m.start() - (value == "." and plain.text[m.start() - 1] == " ")
                end = m.end() + (value in ".+" and plain.text[m.end():m.end() + 1] == " ")
                if start >= last:
                    edits.append((start, end, value))
                    last = end
        plain.replace(edits)
    if "dot" in lower or "@" in lower or "at" in lower and _BRACKET.search(plain.text):
        plain.replace([(m.start(), m.end(), "." if m["dot"] else "@") for m in _DISGUISED_MAIL.finditer(plain.text)
                       if m[0] != "@"])
    return plain


_BRACKET = re.compile(r"(?i)[(\[{<]\s?at\s?[)\]}>]")


_LONG_DASH = re.compile(r"[‒–—]")
_WORD_OR_DASH = re.compile(r"[\w‒–—-]*")


def _without_dash(text: str, start: int, end: int) -> int:
    """The end of an address. A long dash and a last word behind it are prose; no address ends in a label with a dash."""
    last = _WORD_OR_DASH.match(text[start:end][::-1]).end()
    dash = _LONG_DASH.search(text, end - last, end)
    return dash.start() if dash else end


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The undisguised spans of a text, and all spans: those and the disguised ones that reach beyond them."""
    base = plain_spans(text)
    plain = undisguise(text)
    if not plain.changed:
        return base, base
    taken: list[tuple[int, int]] = []  # what the undisguised spans cover, in stretches that don't touch
    for start, end in sorted((start, end) for _, start, end in base):
        if taken and start <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(taken[-1][1], end)
        else:
            taken.append((start, end))
    more = []
    for kind, start, end in plain_spans(plain.text):
        start, end = plain.source(start, end)
        if kind == "email":
            end = _without_dash(text, start, end)
        i = bisect_right(taken, (start, len(text) + 1))
        if i == 0 or taken[i - 1][1] < end:
            more.append((kind, start, end))
    return base, sorted([*base, *more], key=lambda s: (KINDS.index(s[0]), s[1])) if more else base


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets, as in [EMAIL]; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with the personal data of each text added (same-named columns are replaced).

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count all spans of a kind,
    ``spans`` lists them as kind:start:end by kind and start, and ``base_sha256``
    is the SHA-256 of the same list of only the undisguised ones. A null text
    counts as empty. Texts of any length are searched as a whole, in time that
    grows with their length.
    """
    fields = ["base_sha256", "spans", *[f"n_{k}" for k in KINDS]]

    @F.arrow_udf("struct<base_sha256:string,spans:string,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            base, spans = personal_spans(value.as_py() or "")
            counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
            rows.append((hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans), *counts))
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 4]
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], fields)

    marked = docs.withColumn("_found", found(docs[text]))
    return marked.withColumns({f: F.col(f"_found.{f}") for f in fields}).drop("_found")


def mask_personal_data(text: Column) -> Column:
    """A text column with all personal data replaced by the name of its kind; null for null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        bodies = (t.as_py() for t in texts)
        return pa.array([None if b is None else mask(b, personal_spans(b)[1]) for b in bodies], pa.string())

    return masked(text)
