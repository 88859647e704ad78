"""Vectorised hashing of a text's words and word shingles, for Python workers.

A word's hash depends on its bytes alone, so equal words hash alike in any text,
batch or partition. All arithmetic is modulo 2**64 on numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Words are runs of bytes other than ASCII white space.
WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are hashed in blocks of about this many bytes, so memory stays bounded.
BLOCK_BYTES = 1 << 21

_SPACE = re.compile(b"[" + re.escape(WHITE_SPACE) + b"]")
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base & _MASK, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = np.arange(256)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about BLOCK_BYTES; longer ones are cut at white space."""
    owners: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text) or not text:
            cut = len(text)
            if cut - at > BLOCK_BYTES:
                space = _SPACE.search(text, at + BLOCK_BYTES)
                cut = space.start() if space else cut
            owners.append(i)
            parts.append(text[at:cut] if at or cut < len(text) else text)
            size += cut - at
            at = cut
            if size >= BLOCK_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
            if not text:
                break
    if parts:
        yield owners, parts


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one more entry than there are texts. ``fold_case``
    hashes A-Z like a-z.
    """
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    counts = np.zeros(len(texts) + 1, np.int64)
    found = [np.zeros(0, np.uint64)]
    for owners, parts in _blocks(texts):
        data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = _POWERS.get(len(data))
        total = values[data]
        total *= up[: len(data)]
        np.cumsum(total, out=total)
        found.append(mix((total[ends - 1] - total[starts - 1]) * down[starts]))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
        np.add.at(counts, np.asarray(owners) + 1, np.diff(np.searchsorted(starts, begins)))
    return np.concatenate(found), np.cumsum(counts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside each text, and their bounds.

    A text with fewer words (but at least one) has its whole sequence as its
    only shingle; a text without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, (sizes > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    if not len(words):
        return np.zeros(0, np.uint64), out_bounds
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(_BASE) + padded[k : k + len(words)]
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = bounds[:-1][owner] + np.arange(out_bounds[-1]) - out_bounds[:-1][owner]
    hashes = rolled[first]
    for i in np.flatnonzero((sizes > 0) & (sizes < width)):
        whole = np.uint64(int(sizes[i]))
        for w in words[bounds[i] : bounds[i + 1]]:
            whole = np.uint64((int(whole) * _BASE + int(w)) & _MASK)
        hashes[out_bounds[i]] = whole
    return mix(hashes), out_bounds
