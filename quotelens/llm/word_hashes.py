"""Words of whole texts as 64-bit hashes, read straight from Arrow buffers.

The text operators compare words and runs of words, never their spelling, so
each task turns its texts into arrays of word hashes without making a Python
string per word.  A word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.

Equal words have equal hashes; two different ones among a billion collide with
a chance of about 3 in 100.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so that the temporary
# arrays stay small; a longer text is one slice of its own.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that any bits of the result serve as a hash."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the base and of its inverse, computed once per worker."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), SLICE_BYTES // 2)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up[:n], cls.down[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, whatever the place of the run."""
    up, down = _Powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of some texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``.

    ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within one text, and the hashes of these runs."""
        last = np.repeat(self.bounds[1:], self.counts()) - size
        first = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return first, run_hashes(self.hashes, first, first + size)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts and where each begins and ends in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that together cover ``texts``, each of about ``size`` bytes or a single longer text."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def split_words(texts: pa.Array, fold_case: bool) -> Words:
    """The words of each text; with ``fold_case``, A-Z count as a-z."""
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    at_text = np.zeros(len(data) + 1, dtype=bool)
    at_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | at_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | at_text))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    bounds = np.searchsorted(starts, offsets)
    return Words(run_hashes(values, starts, ends), bounds, data, starts, ends)


def worded_slices(texts: pa.Array, fold_case: bool) -> Iterator[tuple[int, int, Words]]:
    """Row ranges of ``texts`` with their words."""
    for start, end in slices(texts):
        yield start, end, split_words(texts[start:end], fold_case)
