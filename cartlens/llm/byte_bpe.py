"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

For every prefix of a piece of text the encoding ends in exactly one token.  If that last
token is known for all shorter prefixes, the last token of the next prefix is the one
vocabulary entry ``t`` ending there that may follow the last token before it; two tokens
may stand side by side when merging their joint bytes gives the same two tokens back.
Storing one token per prefix makes the work linear in the length, lets text be appended
without encoding it again, and confines an edit to its surroundings (`PrefixTable`).
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files of the byte-level vocabularies expect text to be split into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and neighbouring tokens remembered by one Python worker (bounds its memory).
CACHED_PIECES = 150_000
CACHED_NEIGHBOURS = 300_000
CACHED_OPENINGS = 60_000
#: Words share their first letters: the table of so many opening bytes is kept and extended.
SHARED_OPENING = 6

_WHITE_PAIR = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")


class Vocabulary:
    """Tokens by rank, as a rank file (base64 token, rank per line) states them."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        #: For two tokens, the left one's rank shifted by 20 bits: whether they may be neighbours.
        self.neighbours: dict[int, bool] = {}
        self._openings: dict[bytes, PrefixTable] = {}
        self._packed = [rank.to_bytes(4, "little") for rank in range(len(self.tokens))]
        self._known: dict[str, bytes] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def endings(self) -> dict[bytes, int]:
        """Every ending of a token, with the token's rank if the ending is itself a token."""
        return {t[i:]: self.ranks.get(t[i:], -1) for t in self.ranks for i in range(len(t))}

    def merged(self, data: bytes) -> list[int]:
        """The definition of BPE: merge the leftmost pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [
                (rank, i)
                for i in range(len(parts) - 1)
                if (rank := self.ranks.get(parts[i] + parts[i + 1])) is not None
            ]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may stand directly after ``left`` (-1: at the start)."""
        found = self.neighbours.get(left << 20 | right)
        if found is None:
            if len(self.neighbours) >= CACHED_NEIGHBOURS:
                self.neighbours.clear()
            pair = [right] if left < 0 else [left, right]
            found = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
            self.neighbours[left << 20 | right] = found
        return found

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is itself a token is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        opening = piece[:SHARED_OPENING]
        table = self._openings.get(opening)
        if table is None:
            if len(self._openings) >= CACHED_OPENINGS:
                self._openings.clear()
            table = self._openings[opening] = PrefixTable(self, opening)
        return table.extended(piece[SHARED_OPENING:]).ids()

    def _packed_chunk(self, chunk: str) -> bytes:
        """Packed ids of text between two lone spaces, remembered like each of its pieces."""
        pieces, known = self._split(chunk), self._known
        if len(pieces) == 1:
            packed = b"".join([self._packed[i] for i in self.piece_ids(chunk.encode("utf-8", "replace"))])
        else:
            packed = b"".join([known.get(p) or self._packed_chunk(p) for p in pieces])
        if len(chunk) <= 64:
            if len(known) >= CACHED_PIECES:
                known.clear()
            known[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers.

        A lone space between two other characters always opens a piece, so the text is cut
        there first and each chunk is looked up as a whole before the pattern is applied.
        """
        if not text:
            return b""
        parts = text.split(" ")
        if "" in parts or _WHITE_PAIR.search(text):
            parts = _LONE_SPACE.split(text)
        known, out = self._known, []
        for i, part in enumerate(parts):
            chunk = " " + part if i else part
            out.append(known.get(chunk) or self._packed_chunk(chunk))
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays as it is."""
        self.data += data
        self._grow(len(self.data))

    def extended(self, data: bytes) -> PrefixTable:
        """A table of this text followed by ``data``; this one stays as it is."""
        longer = PrefixTable(self.vocabulary)
        longer.data, longer.last = self.data, self.last.copy()
        longer.append(data)
        return longer

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of bytes start..stop and renew only the prefixes it affects.

        A prefix's last token depends on the prefixes at most one token length before it, so
        once as many in a row agree with the old ones, all later ones do too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, agreed = old[: start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            self._grow(end)
            before = end - shift
            same = end > start + len(new) and old[before] == self.last[-1]
            agreed = agreed + 1 if same else 0
            if agreed >= self.vocabulary.longest:
                self.last.extend(old[before + 1 :])
                break

    def _grow(self, stop: int) -> None:
        """Find the last tokens of the next prefixes, up to ``stop`` bytes."""
        data, last, endings = self.data, self.last, self.vocabulary.endings
        follows, ask = self.vocabulary.neighbours.get, self.vocabulary.follows
        for end in range(len(last), stop + 1):
            start = end
            while True:
                start -= 1
                token = endings.get(data[start:end]) if start >= 0 else None
                if token is None:  # no token ends in these bytes, so none ends in more of them
                    raise ValueError("the vocabulary lacks single bytes")
                if token >= 0:
                    fits = follows(last[start] << 20 | token)
                    if fits or fits is None and ask(last[start], token):
                        last.append(token)
                        break

    def ids(self) -> list[int]:
        """The encoding: from the end, one last token after another."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary per Python worker, kept between tasks."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(rank_file)
    return _LOADED[key]


class BytePairCoder:
    """Encodes text columns and decodes id columns with the vocabulary of one rank file.

    The driver reads the file and sends its bytes to the
    executors.  Null texts encode as the empty text; null ids decode to no bytes.
    """

    def __init__(self, spark: SparkSession, rank_path: str) -> None:
        with open(rank_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = _vocabulary(ranks.value)
            for texts in batches:
                yield pd.Series([vocabulary.encode(t or "") for t in texts], dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = _vocabulary(ranks.value)
            for packed in batches:
                yield pd.Series([vocabulary.decode(p or b"") for p in packed], dtype=object)

        @F.pandas_udf("ids binary, bytes binary")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            vocabulary = _vocabulary(ranks.value)
            for texts in batches:
                ids = [vocabulary.encode(t or "") for t in texts]
                decoded = [vocabulary.decode(packed) for packed in ids]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "bytes": pd.Series(decoded, dtype=object)})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Ids as little-endian unsigned 32-bit integers, four bytes each."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ids and of the bytes decoded from them, made by one Python worker."""
        return self._round_trip(text)
