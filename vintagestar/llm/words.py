"""Words of many texts as 64-bit hashes, computed with NumPy over whole batches.

A word's hash is a polynomial over its bytes modulo 2^64, read off running sums, then mixed.
Upper-case A-Z count as lower case. Nothing depends on the process, the batch or the position of
a word, so hashes can be compared across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Everything in ASCII but digits and letters separates words; other characters belong to words.
LETTERS_AND_DIGITS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Only white space separates words.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def folding_table(separators: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns separators into spaces."""
    table = bytearray(range(256))
    for c in range(65, 91):
        table[c] = c + 32
    for c in separators:
        table[c] = 32
    return bytes(table)


def folded_texts(texts: pa.Array, table: bytes) -> list[bytes]:
    """UTF-8 bytes of each text after the table; null reads as empty."""
    raw = texts.cast(pa.large_binary())
    return [(t or b"").translate(table) for t in raw.to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of 64-bit numbers (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Powers of the base and of its inverse, as far as a worker has needed them.
_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size in _known_powers:
        return _known_powers[size]
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    _known_powers.clear()
    _known_powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _known_powers[size]


def _hash_piece(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in one piece of bytes."""
    inside = np.zeros(len(piece) + 2, dtype=np.int8)
    inside[1:-1] = piece != 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    size = max(WINDOW, 1 << int(len(piece) - 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the folded texts, one after another, and where each text's words begin.

    Text i has the words ``hashes[begin[i]:begin[i + 1]]``. The bytes are worked through in
    windows cut between words, so memory beyond the result does not grow with a text's length.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + WINDOW, len(joined))
        while end < len(joined) and joined[end - 1] != 32:
            ahead = np.flatnonzero(joined[end : end + WINDOW] == 32)
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + WINDOW, len(joined))
        h, s = _hash_piece(joined[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingles(hashes: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words as one hash, and where each text's runs begin.

    A text with fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(begin)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(runs) + 1, dtype=np.int64)
    np.cumsum(runs, out=first[1:])
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(first[-1]) - first[text] + begin[text]
    end = begin[text + 1]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < end
        word = np.where(there, hashes[np.minimum(at + k, max(len(hashes) - 1, 0))], np.uint64(0)) if len(at) else out
        out = mix(out * np.uint64(_BASE) + word + np.uint64(k + 1))
    return out, first


def occurrence_numbers(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each value, how many equal values of the same owner stand before it (0, 1, 2, ...)."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    at = np.arange(len(v))
    numbers = np.empty(len(v), dtype=np.uint64)
    numbers[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return numbers
