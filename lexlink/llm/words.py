"""Fast word splitting on UTF-8 bytes, and 64-bit word ids, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_REMEMBERED = 500_000

# ASCII letters and digits and every byte above ASCII belong to words; capitals become small.
_ALNUM_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
    for b in range(256)
)


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_ALNUM_TABLE).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class WordIds(dict):
    """Maps a word to a 64-bit hash and remembers frequent words, up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_grams(ids: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every ``k`` consecutive words; empty if there are fewer words."""
    n = len(ids) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for j in range(k):
        grams = (grams ^ ids[j:n + j]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return grams
