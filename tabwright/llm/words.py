"""Words of a text, as the operators on word sequences see them."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose hash a worker keeps before it starts its table anew.
TABLE_SIZE = 400_000


def plain_words(text: Column) -> Column:
    """The text in lower case with one blank between words; punctuation goes, null becomes empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def words_and_marks(text: Column) -> Column:
    """As plain_words, but runs of punctuation stay as words of their own."""
    return F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"([^\p{L}\p{M}\p{N}\s]+)", " $1 ")


class WordHashes(dict):
    """Hash of each word, computed once per worker while the table lasts."""

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_SIZE:
            self.clear()
        data = word.encode()
        value = self[word] = zlib.crc32(data) << 32 | zlib.crc32(data, 0x9E3779B9)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: The one word table of a worker; all operators share it.
_table = WordHashes()


def word_hashes(words: list[str]) -> np.ndarray:
    """Hash of each word, looked up in the worker's table."""
    return _table.of(words)


def forget_words() -> None:
    """Empty the worker's table."""
    _table.clear()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a finalizer of xor-shifts and multiplications)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one run."""
    if len(hashes) < size:
        size = max(1, len(hashes))
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = mixed(out + np.uint64(k + 1)) + hashes[k : len(hashes) - size + 1 + k]
    return mixed(out)
