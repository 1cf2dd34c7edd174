"""Byte-pair encoding by a finite-state transducer, and streaming decoding.

The encoding of a text that ends in a token t is the encoding of what lies
before t, followed by t, if and only if t may follow the last token there. So
reading from left to right, only the positions from which a token can still be
under way matter. A state of the transducer holds these positions: how far each
has come in the vocabulary, and the tokens before it that aren't settled. As
soon as all of them agree on a token, it is written. States and steps are made
when a text first needs them.

Texts are split by a pattern first, and no token crosses a split.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from os.path import commonprefix

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.llm.tokens import PieceCache

#: Splits texts into words with the blank before them, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Steps that a transducer remembers before it starts afresh.
KNOWN_STEPS = 500_000
#: Bytes of ids decoded at a time.
PART_BYTES = 1 << 18
_BYTES = [bytes((byte,)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file with a line of base64 and rank for each."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(data: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """Tokens of ``data`` by joining the neighbours of lowest rank until none, or ``least`` parts, are left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > least:
        rank, place = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[place:place + 2] = [parts[place] + parts[place + 1]]
    return parts


class Transducer:
    """Encodes pieces of text; its states are numbers, made on demand and bounded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        longer = {token[:end] for token in ranks for end in range(1, len(token))}
        #: Every beginning of a token, with its id if it is one and whether it goes on.
        self.beginnings = {begun: (begun, ranks.get(begun), begun in longer) for begun in longer | ranks.keys()}
        #: What a token's first or last part is while it is being joined, and the rank that ends each.
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        #: Next state by state and byte.
        self.steps: dict[int, int] = {}
        #: What each state stands for: the last token written if it matters, what leaves on entering the state,
        #: and by turns how far a position has come and the tokens before it.
        self.meanings: list[tuple] = [()]
        self.written: list[tuple[int, ...]] = [()]
        self.numbers: dict[tuple, int] = {}
        self.start = self._state(None, (), [b"", ()])

    def _state(self, last: int | None, written: tuple[int, ...], threads: list) -> int:
        # The last token written only matters to a position right behind it.
        meaning = (None if all(threads[1::2]) else last, written, *threads)
        number = self.numbers.setdefault(meaning, len(self.meanings))
        if number == len(self.meanings):
            self.meanings.append(meaning)
            self.written.append(written)
        return number

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        if (token, side) not in self.edges:
            part, ends, found = token, len(self.ranks), []
            while True:
                found.append((part, ends))
                if len(part) == 1:
                    break
                ends, part = self.ranks[part], merge(part, self.ranks, 2)[side]
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether two tokens side by side stay as they are: no join across their border comes first."""
        if before is None:
            return True
        left, right = self._edge(self.tokens[before], -1), self._edge(self.tokens[token], 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b)
            # Of equal ranks, the leftmost is joined first.
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == len(self.ranks):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        meaning, threads, ended, byte_text = self.meanings[state], [], None, _BYTES[byte]
        last, written = meaning[0], ()
        for begun, path in zip(meaning[2::2], meaning[3::2]):
            found = self.beginnings.get(begun + byte_text)
            if found:
                begun, token, goes_on = found
                if ended is None and token is not None and self._may_follow(path[-1] if path else last, token):
                    ended = (*path, token)
                if goes_on:
                    threads += begun, path
        threads += b"", ended
        paths = threads[1::2]
        if all(paths):
            # What the smallest and the largest path agree on, all of them do.
            written = tuple(commonprefix((min(paths), max(paths))))
            if written:
                last = written[-1]
                threads[1::2] = [path[len(written):] for path in paths]
        self.steps[state << 8 | byte] = found = self._state(last, written, threads)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(self.steps) > KNOWN_STEPS:
            self._restart()
        ids, state, steps, written = [], self.start, self.steps, self.written
        for byte in piece:
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            if written[state]:
                ids += written[state]
        return ids + list(self.meanings[state][-1])


class BytePairs:
    """Encoder and decoder of one vocabulary; ids travel as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str, split: str = SPLIT):
        self.ranks, self.split = read_ranks(path), regex.compile(split)
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def packed(self) -> Callable[[str], bytes]:
        """Ids of one piece. Made when first needed: decoding does without the transducer and its memory."""
        transducer = Transducer(self.ranks)
        return PieceCache(lambda piece: array("I", transducer.encode(piece.encode())).tobytes()).__getitem__

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.packed, self.split.findall(text)))

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of ids that arrive in parts; a character is held back until its last byte is there."""
        waiting = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            yield waiting.decode(b"".join(map(self.tokens.__getitem__, array("I", part))))
        yield waiting.decode(b"", final=True)


@lru_cache(2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for each worker process and vocabulary."""
    return BytePairs(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as packed 32-bit numbers; null and empty texts have none.

    Special tokens are ordinary text.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = byte_pairs(path)
        return pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

    # Declared so that each use of the result doesn't encode every text again.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """Text of a column that ``encode`` gave; null without ids. Broken characters become U+FFFD."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        decoder = byte_pairs(path)
        return pd.Series([None if packed is None else "".join(
            decoder.decode(packed[at:at + PART_BYTES] for at in range(0, len(packed), PART_BYTES)))
            for packed in column], dtype=object)

    return decoded(ids)
