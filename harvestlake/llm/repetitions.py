"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are identical.
Runs are found by catching squares, words followed by their own repetition. A
text is cut into blocks of 1, 2, 4, ... words, and every completed block has a
catcher. The catcher of a block of b words compares the b-word suffixes that end
within the words appended next with its block; a suffix that equals it, b to
2b - 1 words later, starts a square of that period. The comparison is then
carried on word by word in both directions, which merges all squares of one
period into one run. A run of four periods or more holds two neighbouring blocks
that both catch it, so a single hit is no reason to compare further.

No comparison depends on the result of another of its size, so the words of many
texts are appended together and each size takes one array comparison. This
needs a number of steps that grows with n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
_SLICE_BYTES = 8 << 20  # of texts that are worked on together; a longer text is worked on alone
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "uint64")

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    values ^= values >> np.uint64(32)
    values *= _FACTORS[1]
    values ^= values >> np.uint64(29)
    return values


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    done, step, size = 0, 64, min(len(one), len(other))
    while done < size:
        differ = one[done:min(done + step, size)] != other[done:min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return size


def _run_around(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First word and end of the longest stretch around ``at`` whose words recur after ``period`` words."""
    after = _agreeing(words[at:], words[at + period:])
    before = _agreeing(words[:at][::-1], words[:at + period][::-1])
    return at - before, at + after + period


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in texts that follow each other, shortest text first.

    ``words`` holds a number for each word and one number that occurs nowhere
    else after each text; ``lengths`` are the texts' numbers of words without it.
    """
    ends = np.cumsum(lengths + 1)
    hashes = _mixed(words.astype("uint64") * _FACTORS[0])
    runs: list[tuple[int, int, int]] = []
    first, block = 0, 1  # texts before ``first`` are too short for a run with this block's periods
    while True:
        long_enough = int(np.searchsorted(lengths, max(LEAST_WORDS, LEAST_PERIODS * block)))
        if long_enough == len(lengths):
            return sorted(runs)
        start = int(ends[long_enough - 1]) if long_enough else 0
        hashes, first = hashes[start - first:], start
        catchers = len(hashes) // block - 1
        caught = hashes[block:block + catchers * block].reshape(catchers, block) == hashes[:catchers * block:block, None]
        begins = caught[:-1] & caught[1:]  # two neighbours catch, and the one before them doesn't
        begins[1:] &= ~caught[:-2]
        found = np.flatnonzero(begins)
        at, period = first + found // block * block, block + found % block
        if runs and len(found):  # within a run, its period's multiples are no news
            known = np.array(sorted(runs))
            reach = np.maximum.accumulate(np.append(0, known[:, 1]))
            news = reach[np.searchsorted(known[:, 0], at, "right")] < at + period + block
            at, period = at[news], period[news]
        for a, p in zip(at.tolist(), period.tolist()):
            begin, end = _run_around(words, a, p)
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * p):
                runs.append((begin, end, p))
        # The hash of a block twice as long is made from those of its halves; near the end there are none.
        paired = hashes[:-block] * _FACTORS[0] + hashes[block:]
        hashes = np.zeros(len(hashes), "uint64")
        hashes[:len(paired)] = _mixed(paired)
        hashes[max(len(paired) - block + 1, 0):] = 0
        block *= 2


def _word_lists(texts: pa.Array) -> pa.ListArray:
    """The words of each text, parted by the white space of ASCII; none for null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _collapse(texts: pa.Array) -> pa.StructArray:
    """The runs of each text, and its words without the repetitions."""
    lists = _word_lists(texts)
    flat = lists.flatten()
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype("int64")
    offsets = np.append(0, np.cumsum(lengths))
    codes = flat.dictionary_encode().indices.to_numpy().astype("int64")

    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= LEAST_WORDS]
    sizes = lengths[order]
    begins = np.cumsum(sizes + 1) - sizes - 1  # where each text starts among those that are searched
    words = np.empty(int((sizes + 1).sum()), "int64")
    own = np.ones(len(words), bool)
    own[begins + sizes] = False
    words[~own] = -1 - np.arange(len(sizes))
    words[own] = codes[np.arange(int(sizes.sum())) + np.repeat(offsets[order] - begins + np.arange(len(sizes)), sizes)]

    found = np.array(find_runs(words, sizes), "int64").reshape(-1, 3)
    text = np.searchsorted(begins, found[:, 0], "right") - 1
    start, length, period, text = found[:, 0] - begins[text], found[:, 1] - found[:, 0], found[:, 2], order[text]
    by_text = np.lexsort((period, start, text))
    start, length, period, text = (column[by_text] for column in (start, length, period, text))

    if len(found):
        repeats = np.zeros(len(flat) + 1, "int64")
        np.add.at(repeats, offsets[text] + start + period, 1)
        np.add.at(repeats, offsets[text] + start + length, -1)
        kept = np.cumsum(repeats[:-1]) == 0
        flat, offsets = flat.filter(pa.array(kept)), np.append(0, np.cumsum(kept))[offsets]
    missing = texts.is_null()
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat), " ")
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
                                    pa.StructArray.from_arrays([start, length, period], fields=list(_RUN)))
    return pa.StructArray.from_arrays([runs, joined], names=["runs", "collapsed"], mask=missing)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``_SLICE_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("int64")
    part = np.cumsum(sizes) // _SLICE_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        yield texts.slice(begin, end - begin)


def repeated_runs(text: Column) -> Column:
    """The runs of a text column and the text without their repetitions: see ``RUNS_TYPE``.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    every stretch that has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    times its smallest period and can't be made longer, by start, then period;
    runs may overlap. ``collapsed`` holds the words outside runs and the first
    period of each run, joined by single spaces; a word that another run repeats
    is left out. A null text gives null; a text without words gives no runs and
    an empty text. Texts of any length are searched as a whole. Each row is
    worked on by itself, so repeated rows give repeated results, and an empty
    table gives an empty one.
    """
    @F.arrow_udf(RUNS_TYPE)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_collapse(part) for part in _slices(texts)])

    return collapse(text)
