"""Judge texts by how far their characters and common words are from those of their language.

Each language's reference is learned from the documents themselves, twice, the
second time without those that are far from the first references: how its
characters divide into classes, and how often its most common words occur. A
document's own shares are compared with every reference by Jensen-Shannon
distance (0: equal, 1: nothing in common), and the nearest language counts.
Texts of menus, tables, symbols or shouting are far from all languages.

All work is done by Spark's own functions, text by text; only the counts for the
references are added up across documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.session import new_work_dir

#: Plain rules: a text of fewer words, or of a larger share of repeated words, fails without a comparison.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

#: References are made for so many languages, those with the most documents, from so many words each.
#: The most common words of a language are short, so only words of so many characters are counted.
LANGUAGES = 50
COMMON_WORDS = 30
SHORT_WORD = 4

#: A text is too far from its language beyond these distances. The fewer words, the more its shares are due to
#: chance: distances may be larger by ``CHANCE`` for a text of one word, by half for two, and so on.
MOST_CHARACTER_DISTANCE = 0.2
MOST_WORD_DISTANCE = 0.3
CHANCE = 3.0
#: Shorter texts aren't compared.
LEAST_WORDS_COMPARED = 50

# Characters besides small letters; all others are one more class.
_CLASSES = (r"\p{Lu}", r"\p{Nd}", r".,;:?!'\"()\-", r"#*$%&|<>")
_SPACE = r"[ \t-\r]+"


@dataclass(frozen=True)
class References:
    """The common words of all languages, and each language's shares: (characters by class, words, all others last)."""

    words: tuple[str, ...]
    shares: tuple[tuple[tuple[float, ...], tuple[float, ...]], ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _left(text: Column, classes: str) -> Column:
    """How many characters are of the given classes."""
    return F.length(F.regexp_replace(text, f"[^{classes}]+", ""))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW_WORDS`` words that occur twice or more."""
    def repeated(codes: Column) -> Column:
        windows = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(_let(_let(windows, places), covered))

    def places(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: F.coalesce(w.code == F.get(windows, i - 1).code, F.lit(False))
                         | F.coalesce(w.code == F.get(windows, i + 1).code, F.lit(False)))
        return F.sort_array(F.transform(again, lambda w: w.place))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda total, n: total + n)

    codes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))),
                        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW_WORDS)]))
    return _let(codes, repeated)


def _short_words(words: Column) -> Column:
    """The short words among ``words`` with their counts."""
    def counted(found: Column) -> Column:
        begins = F.filter(F.transform(found, lambda w, i: F.when(F.coalesce(w != F.get(found, i - 1), F.lit(True)), i)),
                          lambda i: i.isNotNull())
        return _let(begins, lambda bs: F.transform(bs, lambda b, i: F.struct(
            F.get(found, b).alias("word"), (F.coalesce(F.get(bs, i + 1), F.size(found)) - b).alias("count"))))

    return _let(F.sort_array(F.filter(words, lambda w: F.length(w) <= SHORT_WORD)), counted)


def measure(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and a struct ``measures`` of what is counted in each text; a null text counts as empty."""
    filled = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Most characters are small letters; the others are looked at more closely in what is left without them.
    rows = docs.select(F.struct(*keep).alias("kept"), F.length(filled).alias("length"),
                       F.regexp_replace(filled, r"\p{Ll}+", "").alias("rest"),
                       (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup_lines"),
                       _let(words_of(filled), lambda words: F.struct(
                           F.size(words).alias("n"), _repeated_words(words).alias("repeated"),
                           _short_words(words).alias("short"))).alias("words"))
    spaces = _left(F.col("rest"), r" \t-\r")
    classes = [_left(F.col("rest"), c) for c in _CLASSES]
    small = F.col("length") - F.length("rest")
    other = F.length("rest") - spaces - sum(classes[1:], classes[0])
    return rows.select("kept.*", F.struct(
        F.col("words.n").cast("bigint").alias("n_words"), (F.col("length") - spaces).cast("bigint").alias("word_chars"),
        classes[-1].cast("bigint").alias("n_symbols"), F.col("dup_lines").cast("bigint").alias("n_dup_lines"),
        F.col("words.repeated").cast("bigint").alias("n_repeat_words"),
        F.array(small, *classes, other).alias("characters"), F.col("words.short").alias("short_words")).alias("measures"))


def fails_plain_rules(measures: Column) -> Column:
    """Whether a text has too few words or repeats too many."""
    return (measures.n_words < LEAST_WORDS) | (100 * measures.n_repeat_words > MOST_REPEATED_PERCENT * measures.n_words)


def learn_references(measured: DataFrame, lang: str = "lang") -> References:
    """Each language's shares, from the measured texts that pass the plain rules."""
    good = measured.where(measured[lang].isNotNull() & ~fails_plain_rules(measured["measures"])).select(
        measured[lang].alias("lang"), "measures")
    sums = [F.sum(F.col("measures.characters")[i]).alias(f"c{i}") for i in range(len(_CLASSES) + 2)]
    by_size = good.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), F.sum("measures.n_words").alias("n"), *sums)
    totals = by_size.orderBy(F.desc("docs"), "lang").limit(LANGUAGES).collect()
    words = good.where(F.col("lang").isin(*[r.lang for r in totals])).select("lang", F.explode("measures.short_words").alias("w"))
    counts = words.groupBy("lang", "w.word").agg(F.sum("w.count").alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= COMMON_WORDS)
    seen = {(r.lang, r.word): r.n for r in top.collect()}
    common = sorted({word for _, word in seen})
    shares = []
    for row in totals:
        characters = [row[f"c{i}"] for i in range(len(_CLASSES) + 2)]
        found = [seen.get((row.lang, word), 0) for word in common]
        found.append(row.n - sum(found))
        shares.append((tuple(c / sum(characters) for c in characters), tuple(n / row.n for n in found)))
    return References(tuple(common), tuple(shares))


def _part(p: Column, q: Column) -> Column:
    """What a class with the shares p and q adds to the Jensen-Shannon divergence in bits, doubled."""
    def half(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

    return half(p) + half(q)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _distance(parts: Column) -> Column:
    return F.sqrt(F.greatest(parts / 2, F.lit(0.0)))


def with_distances(measured: DataFrame, references: References) -> DataFrame:
    """Add ``nearest``: the distances (words, characters) to the nearest language; null without references."""
    if not references.shares:
        return measured.withColumn("nearest", F.lit(None).cast("struct<words: double, characters: double>"))
    m = measured["measures"]
    n, size = F.greatest(m.n_words, F.lit(1)), F.greatest(m.word_chars, F.lit(1))
    shares = F.array(*[F.struct(F.array(*map(F.lit, c)).alias("characters"), F.array(*map(F.lit, w)).alias("words"))
                       for c, w in references.shares])

    listed = F.array(*map(F.lit, references.words)).cast("array<string>")
    common = F.filter(F.transform(m.short_words, lambda w: F.struct(F.array_position(listed, w.word).cast("int").alias("word"),
                                                                    w["count"].alias("count"))), lambda w: w.word > 0)

    def compared(r: Column, common: Column) -> Column:
        characters = _sum(F.transform(m.characters, lambda c, i: _part(c / size, F.get(r.characters, i))))
        # Words that the text lacks add their whole share.
        with_shares = F.transform(common, lambda c: F.struct((c["count"] / n).alias("p"), F.get(r.words, c.word - 1).alias("q")))
        sums = _let(with_shares, lambda s: F.struct(
            _sum(F.transform(s, lambda x: _part(x.p, x.q))).alias("parts"), _sum(s.p).alias("p"), _sum(s.q).alias("q")))
        rest = F.element_at(r.words, -1)
        words = _let(sums, lambda s: s.parts + _part(F.greatest(1 - s.p, F.lit(0.0)), rest) + F.greatest(1 - s.q - rest, F.lit(0.0)))
        return F.struct(_distance(words).alias("words"), _distance(characters).alias("characters"))

    nearest = _let(common, lambda c: F.array_min(F.transform(shares, lambda r: compared(r, c))))
    return measured.withColumn("nearest", F.when(m.n_words > 0, nearest))


def _too_far() -> Column:
    m, near = F.col("measures"), F.col("nearest")
    chance = CHANCE / F.greatest(m.n_words, F.lit(1))
    far = (near.words > MOST_WORD_DISTANCE + chance) | (near.characters > MOST_CHARACTER_DISTANCE + chance)
    return F.coalesce((m.n_words >= LEAST_WORDS_COMPARED) & far, F.lit(False))


def judge_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``keep`` columns, ``measures``, the distances to the ``nearest`` language, and whether the text is ``kept``.

    A text fails the plain rules if it has fewer than ``LEAST_WORDS`` words or
    if more than ``MOST_REPEATED_PERCENT`` percent of them lie in repeated
    windows; a null or empty text therefore fails. Any other is kept unless it
    is long enough to compare and too far from the nearest language. Of equally
    near languages the one with nearer characters counts. The language column
    serves only to learn the references: no text is judged by its own label, and
    where no label is given only the plain rules apply. Texts of any length are
    measured as a whole. Repeated rows have repeated results.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "text_measures")
    rows = docs.select(F.struct(*keep).alias("own"), docs[text].alias("text"), docs[lang].alias("lang"))
    measure(rows, ("own", "lang")).write.parquet(f"{work}/all")
    measured = spark.read.parquet(f"{work}/all")
    # Learn again without the texts that are far from all languages.
    near = with_distances(measured, learn_references(measured)).where(~_too_far())
    near.select("lang", "measures").write.parquet(f"{work}/near")
    judged = with_distances(measured, learn_references(spark.read.parquet(f"{work}/near")))
    failed = fails_plain_rules(F.col("measures"))
    return judged.select("own.*", "measures", "nearest", failed.alias("base_failed"),
                         (~failed & ~_too_far()).alias("kept"))
