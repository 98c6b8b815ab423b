"""Vectorised 64-bit hashes of the words and word runs of a text.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Everything here works on one text at a time, so memory follows the longest
text, not the batch.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_RATIO = np.uint64(0x9E3779B97F4A7C17)
_FIRST = np.uint64(0xFF51AFD7ED558CCD)
_SECOND = np.uint64(0xC4CEB9FE1A85EC53)
_HALF = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every 64-bit value over all of its bits (a bijection)."""
    h = (h ^ (h >> _HALF)) * _FIRST
    h = (h ^ (h >> _HALF)) * _SECOND
    return h ^ (h >> _HALF)


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _RATIO)
    codes[list(WHITE_SPACE)] = 0
    return codes


_CODES = _byte_codes()
_SOLID = _CODES != 0


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _RATIO)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS = _powers(256)


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of ``data``."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = _SOLID[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; none for null or blank text."""
    return exact_word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


def exact_word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``data``, in order, with case kept."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    longest = int((ends - starts).max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    codes = _CODES[np.frombuffer(data, dtype=np.uint8)][starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    # White space has code 0, so places past a word's end add nothing.
    return mix(np.add.reduceat(codes * powers[np.minimum(place, len(powers) - 1)], starts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of all words as one run if there are fewer; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        out = mix(out * _RATIO + words[i: len(words) - size + 1 + i])
    return out
