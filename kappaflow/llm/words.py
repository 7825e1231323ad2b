"""Words of UTF-8 texts as 64-bit hashes, and the sets of their shingles."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of alphanumeric words (digits, a-z and all above ASCII) stay, A-Z are lower-cased, others part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def alphanumeric(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all characters above ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class WordHashes(dict):
    """Hash of each word, kept for up to a quarter of a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words of the lower-cased text.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A text
    with fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed(out))
