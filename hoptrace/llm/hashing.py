"""Hashes of words and of runs of words, computed with numpy over many words at once."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class WordHashes(dict):
    """64-bit hash of each word, kept until ``most`` words are held."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self._most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self._most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


KNOWN_WORDS = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    result = np.zeros(max(n, 0), np.uint64)
    for i in range(length):
        result = mix(result + hashes[i:i + n] + np.uint64(i + 1)) if n > 0 else result
    return result
