"""64-bit hashes of all words of a text, computed over whole arrays of bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at once; a longer word is still hashed whole.
CHUNK = 1 << 17


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, ``n`` of them."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_up, _down = powers(BASE, 2 * CHUNK), powers(INVERSE, 2 * CHUNK)


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on all bits."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of ``text``, whose words are parted by spaces alone.

    A word's hash is the polynomial of its bytes modulo 2**64, mixed; the same
    word has the same hash on every machine.
    """
    global _up, _down
    hashes, firsts, ends, i = [], [], [], 0
    while i < len(text):
        end = text.find(b" ", i + CHUNK)
        end = len(text) if end < 0 else end
        a = np.frombuffer(text, np.uint8, end - i, i)
        if len(a) > len(_up):
            _up, _down = powers(BASE, len(a)), powers(INVERSE, len(a))
        edges = np.flatnonzero(np.diff((a != 32).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(_up[: len(a)] * (a + np.uint64(1)), out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * _down[first]))
        firsts.append(first + i)
        ends.append(last + i)
        i = end + 1
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(ends)


def span_hashes(text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes from one of the ascending ``begins`` to the next; the last goes to the end."""
    global _up, _down
    ends, out, i = np.append(begins[1:], len(text)), np.zeros(len(begins), np.uint64), 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + CHUNK, "right")))
        a = text[begins[i]: ends[j - 1]]
        if len(a) > len(_up):
            _up, _down = powers(BASE, len(a)), powers(INVERSE, len(a))
        sums = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(_up[: len(a)] * (a + np.uint64(1)), out=sums[1:])
        first, last = begins[i:j] - begins[i], ends[i:j] - begins[i]
        out[i:j] = mixed((sums[last] - sums[first]) * _down[first])
        i = j
    return out
