"""SentencePiece vocabularies of the merging kind: exact encoding by an agenda of symbol pairs, and decoding.

A text's characters are its first symbols.  Every pair of neighbours that makes
a piece of the vocabulary stands on an agenda, best score first and leftmost
among equals.  The best pair is joined, its new neighbours go on the agenda,
and so on until no pair is left.  Characters without a piece become their
bytes' pieces.

No piece holds a space mark after another character, and some characters are in
no longer piece at all, so texts are cut there into words that are encoded on
their own and remembered.  The agendas of a batch's new short words advance
together: in each turn, every word joins its best pair.

The sentencepiece library reads the model file, normalises texts, and can be
asked to confirm the result.  The file has to exist at its path on every machine.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.llm.merging import Merges, packed_runs
from rowgate.llm.token_table import TokenTable, each_list, in_groups, packed_lists

#: Stands for a space in pieces.
SPACE_MARK = "▁"
#: Encoded words that a Python worker remembers before it starts afresh, and the longest that count as short.
REMEMBERED, SHORT = 300_000, 32


@lru_cache(maxsize=2)
def library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class PieceEncoder(dict):
    """Words with their token ids as packed 32-bit integers; fills itself on demand."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = model = library(path)
        every = range(model.vocab_size())
        self.byte_ids = [i for i in every if model.is_byte(i)]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(model.is_unused(i) for i in plain):
            raise ValueError(f"{path} has unused pieces, which this encoder does not support")
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}

        joining = {c for piece in self.ids if len(piece) > 1 for c in piece} - {SPACE_MARK}
        whole = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids)
        word = f"{SPACE_MARK}*[{re.escape(''.join(sorted(joining)))}]+|{SPACE_MARK}+|." if joining else "."
        self.words = re.compile(".+" if whole else word, re.DOTALL)

        # The same as numbers: the piece of each character, and of each pair of pieces.
        self.of_character = np.full(0x110000, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        place = dict(zip(sorted(set(self.order.values())), every))
        pairs = [
            (self.ids[piece[:cut]], self.ids[piece[cut:]], place[self.order[piece]], i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        ]
        self.merges = Merges(pairs)

    def merged(self, word: str) -> list[str]:
        """The pieces and single characters that merging leaves of ``word``."""
        order, symbols, count = self.order, list(word), len(word)
        left_of, right_of = list(range(-1, count - 1)), list(range(1, count + 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        agenda = [(order[pair], at, pair) for at, pair in enumerate(pairs) if pair in order]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = right_of[left]
            # A pair is out of date when one of its symbols has grown or is gone.
            if right == count or not symbols[left] or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue
            symbols[left], symbols[right] = pair, ""
            after = right_of[left] = right_of[right]
            if after < count:
                left_of[after] = left
                joined = pair + symbols[after]
                if joined in order:
                    heappush(agenda, (order[joined], left, joined))
            before = left_of[left]
            if before >= 0:
                joined = symbols[before] + pair
                if joined in order:
                    heappush(agenda, (order[joined], before, joined))
        return [symbol for symbol in symbols if symbol]

    def __missing__(self, word: str) -> bytes:
        tokens = array("i")
        for symbol in self.merged(word):
            token = self.ids.get(symbol)
            if token is not None:
                tokens.append(token)
            elif self.byte_ids:
                tokens.extend(self.byte_ids[b] for b in symbol.encode("utf-8"))
            elif not tokens or tokens[-1] != self.model.unk_id():  # a run of unknown characters is one token
                tokens.append(self.model.unk_id())
        packed = tokens.tobytes()
        if len(word) <= SHORT:
            self[word] = packed
        return packed

    def learn(self, words: list[str]) -> None:
        """Encode short words together; those with characters that are no pieces are left to be encoded alone."""
        sizes = np.array([len(word) for word in words])
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        known = np.minimum.reduceat(symbols, np.cumsum(sizes) - sizes) >= 0
        merged, counts = self.merges.merge(symbols[np.repeat(known, sizes)], sizes[known])
        self.update(zip(compress(words, known), packed_runs(merged, counts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of whole texts, each between the begin and end ids."""
        if len(self) >= REMEMBERED:
            self.clear()
        found = [self.words.findall(self.model.normalize(text)) if text else [] for text in texts]
        new = [word for word in set().union(*found).difference(self) if 1 < len(word) <= SHORT]
        if new:
            self.learn(new)
        begin, end = (array("i", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return [b"".join([begin, *map(self.__getitem__, words), end]) for words in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def utf8_text(found: bytes) -> str:
    """``found`` as text, with U+FFFD for every byte that is no UTF-8."""
    try:
        return found.decode("utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", found.decode("utf-8", "surrogateescape"))


class PieceDecoder:
    """Offset table over the pieces' bytes; control tokens have none."""

    def __init__(self, path: str) -> None:
        model = library(path)
        every = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in every]
        shown = {i: piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)}
        shown |= {i: bytes([int(pieces[i][3:-1], 16)]) for i in every if model.is_byte(i)}
        shown |= {i: " ⁇ ".encode() for i in every if model.is_unknown(i)}  # as the library shows unknown text
        shown |= {i: b"" for i in every if model.is_control(i)}
        self.control = np.array([model.is_control(i) for i in every])
        self.marked = np.array([piece.startswith(SPACE_MARK) for piece in pieces])
        self.table = TokenTable(shown)

    def text(self, tokens: np.ndarray) -> str:
        control = self.control[tokens]
        text = "".join(utf8_text(self.table.bytes_of(run)) for run in np.split(tokens, np.flatnonzero(control)))
        shown = tokens[~control]
        return text[1:] if len(shown) and self.marked[shown[0]] else text


@lru_cache(maxsize=2)
def decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def _encoded(texts: pa.Array, path: str) -> pa.Array:
    return packed_lists(ids for some in in_groups(texts) for ids in encoder(path).encode(some))


def _digests(lists: pa.Array) -> pa.Array:
    return each_list(lists, lambda tokens: hashlib.sha256(tokens.astype("<u4").tobytes()).hexdigest())


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column with begin and end ids; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, path)

    return ids(text)


def same_as_library(text: Column, ids: Column, path: str) -> Column:
    """Whether the sentencepiece library gives these token ids for the text too."""

    @F.arrow_udf("boolean")
    def same(texts: pa.Array, lists: pa.Array) -> pa.Array:
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        borders = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        known = (library(path).encode(t.as_py() or "", add_bos=True, add_eos=True) for t in texts)
        return pa.array([np.array_equal(tokens[a:b], k) for a, b, k in zip(borders, borders[1:], known)])

    return same(text, ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256, in lowercase hexadecimal, of each array of ids as little-endian 32-bit integers."""

    @F.arrow_udf("string")
    def digests(lists: pa.Array) -> pa.Array:
        return _digests(lists)

    return digests(ids)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of token ids; empty for null.

    The space that encoding puts before a text goes again.  Every byte that is
    no UTF-8 becomes U+FFFD; ids outside the vocabulary stop the job.
    """

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return each_list(lists, decoder(path).text)

    return texts(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, path: str) -> Column:
    """A text column's token ids, their digest and the text decoded from them: (ids, ids_sha256, decoded).

    They are those of ``encode``, ``ids_digest`` and ``decode``, but one Python
    worker makes them all, so the ids are not sent to a second one.
    """

    @F.arrow_udf("ids array<int>, ids_sha256 string, decoded string")
    def all_three(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _digests(ids), each_list(ids, decoder(path).text)], ["ids", "ids_sha256", "decoded"])

    return all_three(text)
