"""Hashed words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
BATCH_BYTES = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs alone give equal outputs."""
    values = (values ^ (values >> np.uint64(32))) * _B
    values = (values ^ (values >> np.uint64(29))) * _A
    return values ^ (values >> np.uint64(32))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin and end.

    Words are runs of anything but ASCII white space; A-Z count as lower case.
    """
    joined = b" ".join([*texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, left = edges[0::2], edges[1::2] - edges[0::2]
    blocks = np.ndarray((len(data) - 7,), "<u8", joined, strides=(1,))
    hashes, at, open_ = left.astype(np.uint64), starts, np.arange(len(starts))
    while len(open_):
        hashes[open_] = mix(hashes[open_] * _A + (blocks[at] & _KEEP[np.minimum(left, 8)]))
        longer = left > 8
        open_, at, left = open_[longer], at[longer] + 8, left[longer] - 8
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], width: int = WIDTH) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, bounds = hashed_words(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _A + words[k:k + len(rolled)]
    rolled = mix(rolled)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            yield np.unique(rolled[start:end - width + 1])
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for word in words[start:end]:
                whole = whole * _A + word
            yield mix(whole + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def batches(texts: Iterable[str | None], size: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about ``size`` bytes; null is empty."""
    batch, total = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        total += len(batch[-1])
        if total >= size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch
