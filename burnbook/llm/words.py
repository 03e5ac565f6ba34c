"""Words of a text as the operators count them, and 64-bit hashes of word windows."""

from __future__ import annotations

import numpy as np
import xxhash

# Everything below 0x80 that is neither a digit nor a letter becomes a space; letters are lowered.
# Bytes from 0x80 up belong to characters outside ASCII and count as letters.
_LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
    b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lowered."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z lowered; ASCII punctuation separates words."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS_AND_DIGITS).split()


class WordHashes(dict):
    """Word -> 64-bit hash, remembered while a task runs.

    The memory stays bounded: the store starts anew after ``limit`` words.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, in text order; none if there are fewer words."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mixed(out + word_hashes[i:i + n])
    return out
