"""Token ids of texts, piece by piece, as the tokenizers library gives them."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_BYTES = 1 << 26

# Splitting rule of byte-level BPE for texts of Latin script: letters, digits
# and white space are spelled out because Python's own classes differ.
_LETTER, _DIGIT, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_PIECE = re.compile(f" ?[{_LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_OTHER_SCRIPT = re.compile("[^\x00-ɏ‐-‧‰-‾€™]")


class PieceCache(dict):
    """Results by piece of text, worked out when first asked for; bounded in memory."""

    def __init__(self, result: Callable[[str], object]):
        self.result, self.size = result, 0

    def __missing__(self, piece: str) -> object:
        if self.size > CACHED_BYTES:
            self.clear()
            self.size = 0
        self[piece] = found = self.result(piece)
        # Roughly what a short text, its result and their place in the table take.
        self.size += 160 + len(piece)
        return found


class PieceTokenizer:
    """Splits texts into pieces that the tokenizer encodes one by one.

    ``pieces`` gives None for a text that must be encoded as a whole: one that
    holds an added token, or any text if the tokenizer isn't byte-level BPE.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Pieces are remembered here, so the model needn't do so too.
        getattr(self.tokenizer.model, "_resize_cache", lambda size: None)(0)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pre = settings.get("pre_tokenizer") or {}
        self.by_piece = (settings.get("normalizer") is None and settings["model"]["type"] == "BPE"
                         and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                         and not pre.get("add_prefix_space"))
        self.added = [token["content"] for token in settings.get("added_tokens", [])]
        self.id_type, self.array_type = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        #: Number of tokens, and token ids as bytes, of one piece.
        self.count = PieceCache(lambda piece: len(self._ids(piece))).__getitem__
        self.packed = PieceCache(lambda piece: self.pack(self._ids(piece))).__getitem__

    def pieces(self, text: str) -> list[str] | None:
        if not self.by_piece or any(token in text for token in self.added):
            return None
        if _OTHER_SCRIPT.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return _PIECE.findall(text)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pack(self, ids: list[int]) -> bytes:
        return array(self.array_type, ids).tobytes()

    def packed_text(self, text: str) -> bytes:
        """Token ids of a whole text, without special ones, as bytes."""
        pieces = self.pieces(text)
        return self.pack(self.whole(text)) if pieces is None else b"".join(map(self.packed, pieces))

    def length(self, text: str) -> int:
        """Number of tokens of a whole text, without special ones."""
        pieces = self.pieces(text)
        return len(self.whole(text)) if pieces is None else sum(map(self.count, pieces))

    def _ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isprintable():
            written = piece.replace(" ", chr(_LETTERS[32]))
        else:
            written = piece.encode("utf-8").decode("latin-1").translate(_LETTERS)
        return [token.id for token in self.tokenizer.model.tokenize(written)]


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes a byte as itself if printable, else as a code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(rest)}


_LETTERS = _byte_letters()


@lru_cache(2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for each worker process and file."""
    return PieceTokenizer(path)


def token_length(text: Column, path: str) -> Column:
    """Number of tokens of a text column in one pass; null and empty texts have none."""

    @F.pandas_udf("long")
    def length(texts: pd.Series) -> pd.Series:
        tokenizer = piece_tokenizer(path)
        return pd.Series([tokenizer.length(t or "") for t in texts], dtype="int64")

    # Declared so that a filter on the result doesn't encode every text again.
    return length.asNondeterministic()(text)
