"""Vectorised word, line and shingle scans over Arrow string columns.

Texts stay in Arrow's contiguous UTF-8 buffer; words are runs of bytes other
than the ASCII white space 0x20 and 0x09-0x0D, which are also runs of the same
characters, since every byte of a longer UTF-8 sequence is 0x80 or above. Words
and lines are told apart by 64-bit polynomial hashes read from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text scanned at once; a longer single text is scanned alone.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


class Chunk:
    """Texts ``first`` to ``first + n`` of a column as one byte array with text bounds."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, lower: bool = False):
        self.data, self.bounds, self.first, self.n = data, bounds, first, len(bounds) - 1
        self._lower = lower
        self._sums: np.ndarray | None = None

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position (empty texts hold none)."""
        return np.searchsorted(self.bounds, at, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word, in order."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~_IS_SPACE[self.data]
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        # a word that runs over the end of a text is two words
        cuts = self.bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends, self.text_of(starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        if self._sums is None:
            _Powers.reach(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_CODES[self._lower][self.data] * _Powers.up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))


def chunks(column: pa.Array, lower: bool = False) -> Iterator[Chunk]:
    """Split a string column into chunks of about ``CHUNK_BYTES``; null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Chunk(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at, lower)
        at = to


def shingle_sets(chunk: Chunk, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    starts, ends, texts = chunk.words()
    words = chunk.hashes(starts, ends)
    bounds = np.searchsorted(texts, np.arange(chunk.n + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = words[a:b]
        width = min(size, len(own))
        if not width:
            yield own
            continue
        made = own[: len(own) - width + 1].copy()
        for k in range(1, width):
            made = mix(made * np.uint64(0x9E3779B97F4A7C15)) + own[k : len(own) - width + 1 + k]
        made = mix(made + np.uint64(width))
        made.sort()
        yield made[np.concatenate([[True], made[1:] != made[:-1]])]
