"""SentencePiece encoding and decoding with a streaming lattice search.

The encoder reads a text once from left to right. For every position it keeps
one backpointer: the piece that ends there in the best segmentation of the text
so far. Only the positions within one maximum piece length can start further
pieces, so only their paths survive; once all of those paths run through one
boundary, the pieces before it can no longer change and their ids are committed.
Memory therefore stays bounded however long a text is.

Two kinds of model are read. In a *unigram* model the best segmentation has the
greatest sum of piece scores. In a *BPE* model it is the one that merging
produces; merging is local, so a piece can follow another exactly if merging the
two pieces' text alone gives those two pieces again, and each position has one
such predecessor. Both give the ids of the public library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space
UNIGRAM, BPE = 1, 2  # model types of the model file
_NORMAL, _BYTE = (1, 4), 6  # piece types of the model file
_UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
_MEMO_ENTRIES = 75_000
_MEMO_LENGTH = 64
_SLICE = 1 << 20


class WordIds(dict):
    """Maps each word to the bytes of its ids, worked out when the word is first met.

    Only so many words are remembered: when the newer ones are full they become
    the older ones, and of those only words that are met again are kept.
    """

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out = work_out
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.work_out(word)
        if len(word) <= _MEMO_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """A SentencePiece vocabulary and its two directions, text to ids and ids to text."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(serialized)
        if proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only models that leave characters as they are can be used")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be used")
        self.merging = proto.trainer_spec.model_type == BPE
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.squeeze = proto.normalizer_spec.remove_extra_whitespaces
        self.unknown_id = proto.trainer_spec.unk_id
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in _NORMAL}
        self.byte_ids = [0] * 256 if any(p.type == _BYTE for p in proto.pieces) else None
        self.surfaces = [""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value] = i
                # Bytes above 127 travel as lone surrogates and are joined into characters at the end.
                self.surfaces[i] = chr(value) if value < 128 else chr(0xDC00 + value)
            elif p.type in _NORMAL:
                self.surfaces[i] = p.piece.replace(SPACE, " ")
        self.surfaces[self.unknown_id] = proto.trainer_spec.unk_surface
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # the length of the longest piece that ends in two given characters
        for piece in self.ids:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 0))
        self.suffixes = {p[i:] for p in self.ids for i in range(len(p))}
        self.unknown_score = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Where no piece continues past the end of a word, all paths converge there and words can be remembered.
        self.breaks_at_words = all(len(_WORDS.findall(p)) == 1 for p in self.ids)
        self.codes = {p: array("i", [i]).tobytes() for p, i in self.ids.items()}
        self.memo = WordIds(self._word_ids)
        self.last: dict[str, str] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> array:
        """The ids of a text, as 32-bit integers."""
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return array("i")
        text = text.replace(" ", SPACE)
        if self.prefix:
            text = SPACE + text
        out = array("i")
        if not self.breaks_at_words:
            self._search(text, out)
            return out
        start = 0
        while start < len(text):
            cut = _WORD_END.search(text, start + _SLICE)
            end = cut.start() + 1 if cut else len(text)
            out.frombytes(b"".join(map(self.memo.__getitem__, _WORDS.findall(text, start, end))))
            start = end
        return out

    def _word_ids(self, word: str) -> bytes:
        if self.merging and len(word) <= _MEMO_LENGTH:
            # One step back; the path before the last piece is shared by all words that begin alike.
            piece = self.last.get(word) or self._last_piece(word)
            before = word[:-len(piece)]
            return self.memo[before] + self._piece_ids(piece) if before else self._piece_ids(piece)
        ids = array("i")
        self._search(word, ids)
        return ids.tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        found = self.codes.get(piece)
        if found is None:
            ids = array("i")
            self._unknown(piece, ids)
            return ids.tobytes()
        return found

    def decode(self, ids) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        text = "".join(map(self.surfaces.__getitem__, ids))
        if _HIGH_BYTE.search(text):
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def _search(self, text: str, out: array) -> None:
        """Append the ids of ``text`` to ``out``, keeping only a window of backpointers."""
        longest, done = self.longest, 0
        back = {0: 0}  # position -> start of the piece that ends there
        best = {0: 0.0}
        for end in range(1, len(text) + 1):
            if self.merging:
                back[end] = self._merged_start(text, back, end)
            else:
                back[end], best[end] = self._scored_start(text, best, end, done)
            if end - done >= 4 * longest and end % longest == 0:
                common = self._common_boundary(back, end, done)
                if common > done:
                    self._commit(text, back, done, common, out)
                    for position in range(done, common):
                        back.pop(position, None)
                        best.pop(position, None)
                    done = common
        self._commit(text, back, done, len(text), out)

    def _last_piece(self, text: str) -> str:
        """The piece that ends the merged form of ``text``; worked out once for each beginning of a word."""
        ids, last, follows = self.ids, self.last, self.follows
        for known in (last, follows):
            if len(known) >= 2 * _MEMO_ENTRIES:
                known.clear()
        found = text[-1]
        for start in range(max(0, len(text) - self.reach.get(text[-2:], 0)), len(text) - 1):
            piece = text[start:]
            if piece in ids:
                before = text[:start]
                pair = (last.get(before) or self._last_piece(before)) if before else "", piece
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._merges_to(*pair)
                if fits:
                    found = piece
                    break
        last[text] = found
        return found

    def _merged_start(self, text: str, back: dict[int, int], end: int) -> int:
        """The start of the one piece that ends the merged form of ``text[:end]``."""
        ids, follows, starts, start = self.ids, self.follows, [], end - 1
        while start in back and (piece := text[start:end]) in self.suffixes:
            if piece in ids:
                starts.append(start)
            start -= 1
        while len(starts) > 1:
            start = starts.pop()
            pair = text[back[start]:start], text[start:end]
            found = follows.get(pair)
            if found is None:
                if len(follows) >= _MEMO_ENTRIES:
                    follows.clear()
                found = follows[pair] = self._merges_to(*pair)
            if found:
                return start
        return end - 1

    def _scored_start(self, text: str, best: dict[int, float], end: int, done: int) -> tuple[int, float]:
        found = end - 1, best[end - 1] + self.scores.get(text[end - 1], self.unknown_score)
        for start in range(max(done, end - self.longest), end - 1):
            score = self.scores.get(text[start:end])
            if score is not None and best[start] + score > found[1]:
                found = start, best[start] + score
        return found

    def _common_boundary(self, back: dict[int, int], end: int, done: int) -> int:
        """The last boundary that every path still open at ``end`` runs through."""
        paths = list(range(max(done, end - self.longest + 1), end + 1))
        while len(set(paths)) > 1:
            last = max(paths)
            paths = [back[p] if p == last else p for p in paths]
            if min(paths) <= done:
                return done
        return paths[0]

    def _commit(self, text: str, back: dict[int, int], start: int, end: int, out: array) -> None:
        pieces = []
        while end > start:
            pieces.append(text[back[end]:end])
            end = back[end]
        unknown = False
        for piece in reversed(pieces):
            found = self.ids.get(piece)
            if found is not None:
                out.append(found)
            elif self.byte_ids or not unknown:  # neighbouring unknown characters share one id
                self._unknown(piece, out)
            unknown = found is None

    def _unknown(self, character: str, out: array) -> None:
        if self.byte_ids:
            out.extend(self.byte_ids[b] for b in character.encode("utf-8", "replace"))
        else:
            out.append(self.unknown_id)

    def _merges_to(self, *pieces: str) -> bool:
        """Whether merging the pieces' characters, best score first, ends in exactly these pieces."""
        parts = list("".join(pieces))
        while len(parts) > 1:
            scored = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [s for s in scored if s is not None]
            if not known:
                break
            at = scored.index(max(known))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [p for p in pieces if p]


# Letters, or a run of other characters (raised digits and fractions among them), each with the spaces before it.
_LETTER = r"[^\W\d_¹²³¼½¾]"
_WORDS = re.compile(rf"{SPACE}*{_LETTER}+|{SPACE}*(?:(?!{_LETTER})[^{SPACE}])+|{SPACE}+")
_WORD_END = re.compile(f"[^{SPACE}]{SPACE}")
_HIGH_BYTE = re.compile("[\udc80-\udcff]")


@lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """The model, built once in each Python process."""
    return PieceModel(serialized)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(texts: pa.Array, pieces: PieceModel) -> pa.ListArray:
    flat, ends = array("i"), [0]
    for value in texts:
        value = value.as_py()
        if value is not None:
            flat += pieces.encode(value)
        ends.append(len(flat))
    offsets = pa.array(np.asarray(ends, dtype="int32"))
    values = pa.array(np.frombuffer(flat, dtype="int32") if flat else np.empty(0, "int32"))
    return pa.ListArray.from_arrays(offsets, values, mask=texts.is_null())


def _decoded(lists: pa.ListArray, pieces: PieceModel) -> pa.Array:
    # One list at a time: the ids of a whole batch would take many times its size as Python numbers.
    ids = (v.values.to_numpy().tolist() if v.is_valid else None for v in lists)
    return pa.array((None if v is None else pieces.decode(v) for v in ids), pa.string())


def encode(text: Column, model: bytes) -> Column:
    """The piece ids of a text column: null for null, no ids for an empty text.

    The model's bytes (under a megabyte; the vocabulary's size, not the data's)
    travel with the function, so executors need no copy of the file.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, load_model(model))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of piece ids; null for null. An unknown id is an error."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(lists, load_model(model))

    return text(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """The piece ids of a text column and the text decoded from them, as a struct (token_ids, decoded).

    Both come from one pass. Decoding an encoded column instead would encode
    every text twice, once for each of the two results.
    """

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        pieces = load_model(model)
        ids = _encoded(texts, pieces)
        return pa.StructArray.from_arrays([ids, _decoded(ids, pieces)], ["token_ids", "decoded"])

    return both(text)


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``token_ids`` and ``n_tokens`` added.

    Existing columns of these two names are replaced. A null text has null ids
    and a null count; repeated rows stay repeated.
    """
    encoded = docs.withColumn("token_ids", encode(docs[text], model))
    return encoded.withColumn("n_tokens", F.when(F.col("token_ids").isNotNull(), F.size("token_ids")))
