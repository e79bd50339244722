"""Byte-level BPE: exact encoding by backtracking over longest token matches, and decoding.

Greedy longest matching alone does not give the tokens that merging gives.  But
a sequence of tokens is what merging gives exactly when every neighbouring pair
is *compatible*: no merge joins the pair's edges before their own merges hide
them.  So the encoder takes the longest token at each place (a trie tells how
far one can reach), steps down to a shorter one when the pair is not
compatible, and steps back when none is left.  A place
that was left once never has to be tried again, since a prefix of a word has one
encoding only.

The vocabulary file is read on each machine by the path given, which has to
exist there.  It is a few megabytes, fixed by the vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property, lru_cache
from math import inf
from typing import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.llm.merging import Merges, packed_runs
from rowgate.llm.token_table import TokenTable, each_list, in_groups, packed_lists

#: How the vocabulary's byte-level pre-tokeniser splits text.
SPLIT = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that SPLIT never crosses; cheap to find, and most of them repeat.  White
#: space as Unicode defines it, which leaves out the separators 1C to 1F.
PIECES = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
#: Encoded pieces that a Python worker remembers before it starts afresh; it keeps those before them too.
REMEMBERED = 75_000
#: Characters of pieces that count as short, which are encoded together.
SHORT = 32
#: Pairs of tokens that it remembers before it starts afresh.
REMEMBERED_PAIRS = 250_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokens:
    """Ids of a byte-level BPE file's tokens and special tokens; tokens are bytes seen as Latin-1 text."""

    def __init__(self, described: dict) -> None:
        self.to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.ids = {self.as_text(t): i for t, i in described["model"]["vocab"].items() if t not in self.special}

    def as_text(self, token: str) -> str:
        return "".join(chr(self.to_byte[c]) for c in token)


def described(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file; words are bytes seen as Latin-1 text.

    What only long words need is made when the first of them comes.
    """

    def __init__(self, path: str) -> None:
        content = described(path)
        tokens = Tokens(content)
        self.special, self.ids = tokens.special, tokens.ids
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        words = [(tokens.as_text(left), tokens.as_text(right)) for left, right in pairs]
        self.pairs = [(self.ids[left], self.ids[right], rank, self.ids[left + right]) for rank, (left, right) in enumerate(words)]
        self.of_byte = np.array([self.ids.get(chr(b), -1) for b in range(256)])
        self.compatible: dict[int, bool] = {}  # both tokens in one number, which takes less memory than a pair

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.pairs)

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        return {(left, right): rank for left, right, rank, _ in self.pairs}

    @cached_property
    def made_by(self) -> dict[int, tuple[int, int]]:
        return {made: (left, right) for left, right, _, made in self.pairs}

    @cached_property
    def tokens(self) -> dict[str, int]:
        """Tokens that merging gives for their own bytes."""
        texts = [*self.ids]
        return {text: self.ids[text] for text, found in zip(texts, self.merged(t.encode("latin-1") for t in texts)) if len(found) == 4}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.tokens))

    @cached_property
    def trie(self) -> ahocorasick.Automaton:
        trie = ahocorasick.Automaton()
        for text, token in self.tokens.items():
            trie.add_word(text, token)
        return trie

    def edge(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """Tokens that lie at one edge of ``token`` while it forms: (token, rank that makes it, rank that hides it)."""
        found, hidden = [], inf
        while True:
            made = self.made_by.get(token)
            rank = self.ranks[made] if made else -1
            found.append((token, rank, hidden))
            if not made:
                return found
            token, hidden = made[side], rank

    def joined_by(self, left: int, right: int) -> float:
        """Rank of the first merge across the border of two neighbouring tokens while both form; inf if none.

        Of equal merges the leftmost goes first, hence the two kinds of comparison.
        """
        first = inf
        for a, a_made, a_hidden in self.edge(left, 1):
            for b, b_made, b_hidden in self.edge(right, 0):
                rank = self.ranks.get((a, b), inf)
                if a_made <= b_hidden and b_made < a_hidden and rank < a_hidden and rank <= b_hidden:
                    first = min(first, max(rank, a_made, b_made))
        return first

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens; remembered per pair."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[pair] = self.joined_by(left, right) == inf
        return known

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given as Latin-1 text of its bytes."""
        known, compatible, reach, longest = self.tokens, self.compatible, self.trie.longest_prefix, self.longest
        tokens: list[int] = []
        starts: list[int] = []
        at, size = 0, len(word)
        end = reach(word[:longest])
        while at < size:
            while end > at:
                token = known.get(word[at:end])
                if token is not None and (not tokens or compatible.get(tokens[-1] << 32 | token) or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    starts.append(at)
                    at = end
                    end += reach(word[at : at + longest])
                    break
                end -= 1
            else:
                tokens.pop()
                at, end = starts.pop(), at - 1
        return tokens

    def merged(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Tokens of many short words, packed as 32-bit integers."""
        words = [*words]
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        return packed_runs(*self.merges.merge(symbols, np.array([*map(len, words)], np.int64)))


class Encoder(dict):
    """Pieces of text with their tokens as packed 32-bit integers; fills itself on demand."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.earlier: dict[str, bytes] = {}
        self.words = regex.compile(SPLIT)
        specials = "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.specials = re.compile(f"({specials})") if specials else None

    def make_room(self) -> None:
        """Start afresh if there is much to remember; not within a text, whose pieces come again soon."""
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece)
        if packed is None and piece in self.vocabulary.special:
            packed = array("i", [self.vocabulary.special[piece]]).tobytes()
        elif packed is None:
            words = self.words.findall(piece)
            if len(words) > 1:  # such as a word and the comma after it
                packed = b"".join(map(self.__getitem__, words))
            else:
                packed = array("i", self.vocabulary.encode_word(piece.encode("utf-8").decode("latin-1"))).tobytes()
        if len(piece) <= SHORT:  # long pieces rarely come again
            self[piece] = packed
        return packed

    def pieces(self, text: str) -> list[str]:
        """The text in pieces; the names of special tokens are pieces of their own."""
        parts = self.specials.split(text) if self.specials else [text]
        if len(parts) == 1:
            return PIECES.findall(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECES.findall(part))]

    def learn(self, pieces: list[str]) -> None:
        """Encode short pieces together, and the words that they consist of."""
        whole = [piece for piece in pieces if piece.strip(" ").isalpha() or piece.isspace()]
        mixed = [*set(pieces).difference(whole)]
        words = self.words.findall("\n".join(mixed))  # no word goes beyond a line break
        new = [*{"\n", *whole, *words}.difference(self)]
        self.update(zip(new, self.vocabulary.merged(map(str.encode, new))))
        line_break = self["\n"]
        tokens = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        borders = np.flatnonzero(tokens == np.frombuffer(line_break, np.int32)[0])
        self.update(zip(mixed, packed_runs(np.delete(tokens, borders), np.diff([-1, *borders, len(tokens)]) - 1)))

    def encode(self, text: str) -> bytes:
        """Tokens of a whole text; the names of special tokens in it become those tokens."""
        self.make_room()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Tokens of whole texts, as ``encode`` gives them."""
        found = [self.pieces(text) for text in texts]
        self.make_room()
        new = set().union(*found).difference(self, self.vocabulary.special)
        self.update((piece, self.earlier[piece]) for piece in new.intersection(self.earlier))
        new = [piece for piece in new.difference(self.earlier) if len(piece) <= SHORT]
        if new:
            self.learn(new)
        return [b"".join(map(self.__getitem__, pieces)) for pieces in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(Vocabulary(path))


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    """Bytes of every token, special tokens by name; far smaller than what encoding needs."""
    tokens = Tokens(described(path))
    pieces = {i: text.encode("latin-1") for text, i in tokens.ids.items()}
    return TokenTable(pieces | {i: text.encode("utf-8") for text, i in tokens.special.items()})


def _encoded(texts: pa.Array, path: str) -> pa.Array:
    return packed_lists(ids for some in in_groups(texts) for ids in encoder(path).encode_all(some))


def _decoded(lists: pa.Array, path: str) -> pa.Array:
    table = token_table(path)
    return each_list(lists, lambda tokens: table.bytes_of(tokens).decode("utf-8", "replace"))


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as an array; an empty array for null or empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, path)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of token ids, special tokens by name; empty for null.

    Bytes that are no UTF-8 become U+FFFD; ids outside the vocabulary stop the job.
    """

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return _decoded(lists, path)

    return texts(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, path: str) -> Column:
    """A text column's token ids and the text decoded from them, as ``encode`` and ``decode`` give them: (ids, decoded).

    One Python worker does both.  Apart, they keep two workers for each task, and
    in time each of these holds the tables for both.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "decoded"])

    return both(text)
