"""Words of many texts as flat arrays: one 64-bit hash per word, computed on the bytes of an Arrow column.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, so that the arrays of a slice stay near 50 MB; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20240301)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) * 2 + 1
INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            grow = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
            cls.up, cls.down = grow(BASE), grow(INVERSE)
        return cls.up, cls.down


class Words:
    """The words of a slice of texts.

    ``data`` holds the bytes of all texts and ``bounds`` where each text
    starts, ``starts`` and ``ends`` the place of each word, ``hashes`` its hash, and
    ``first`` the number of its first word for each text, with one more at the end.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        column = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = LOWER[self.data]
        inside = ~SPACE[self.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.bounds] = True
        before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        self.ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.sums = np.zeros(len(inside) + 1, np.uint64)
        powers, _ = Powers.upto(len(inside) + 1)
        np.cumsum(BYTE_VALUES[self.data] * powers[: len(inside)], out=self.sums[1:])
        self.hashes = self.span_hashes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        _, down = Powers.upto(len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])

    def placed_hashes(self) -> np.ndarray:
        """Another hash of each word, of a random value for each byte at each place.

        It shares no pattern with ``hashes``: words made to be equal in one differ in the other.
        """
        sizes = self.ends - self.starts
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        values = mix((place.astype(np.uint64) << np.uint64(8) | self.data[~SPACE[self.data]]) + np.uint64(BASE))
        sums = np.r_[np.uint64(0), np.cumsum(values)]
        return mix(sums[ends] - sums[ends - sizes])

    def inside(self, chosen: np.ndarray) -> np.ndarray:
        """Whether each byte belongs to a chosen word."""
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[self.starts[chosen]] += 1
        steps[self.ends[chosen]] -= 1
        return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)

    def joined(self, chosen: np.ndarray) -> list[bytes]:
        """The chosen words of each text, joined by single spaces."""
        keep, owner = self.inside(chosen), self.owner()[chosen]
        gaps = self.ends[chosen][:-1][owner[1:] == owner[:-1]]
        data = self.data.copy()
        data[gaps] = ord(" ")
        keep[gaps] = True
        ends = np.r_[0, np.cumsum(keep)][self.bounds].tolist()
        text = data[keep].tobytes()
        return [text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``size`` words from each word on, and whether the run stays within one text."""
        n = len(self.hashes)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        return run_hashes(self.hashes, size), left >= size

    def per_text(self, flags: np.ndarray, by_byte: bool = False) -> np.ndarray:
        """Sum of a value per word, or per byte, over each text."""
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return np.diff(total[self.bounds if by_byte else self.first])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each place on; past the end, of those there are."""
    n = len(hashes)
    up, down = Powers.upto(n + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * up[:n])]
    at = np.arange(n)
    return mix((sums[np.minimum(at + size, n)] - sums[at]) * down[at])


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about SLICE_BYTES of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(sizes)]
    yield from ((int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def sliced(batches: Iterator[pa.RecordBatch], text: str = "text", lower: bool = False) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Small parts of the batches, each with its words."""
    for batch in batches:
        column = batch.column(text)
        for a, b in slices(column):
            yield batch.slice(a, b - a), Words(column.slice(a, b - a), lower)
