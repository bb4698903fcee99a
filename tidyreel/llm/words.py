"""Words of UTF-8 texts as numpy arrays: boundaries, 64-bit hashes and window hashes.

Texts arrive as Arrow string columns. Their UTF-8 bytes lie in one buffer, so words are
found and hashed for a whole slice of a batch at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once. It bounds the numpy arrays of a task; a longer text is one slice.
SLICE_BYTES = 4 << 20

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LANE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words separated by ASCII white space only.
SPACED = _byte_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
#: Bytes of words made of lower-case letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers in which every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data`` and, per text, its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def _lanes(self) -> np.ndarray:
        """The eight bytes from each position on, as one integer."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        return np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))

    def prefix_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words are longer than ``size`` bytes (8 at most), and a hash of the first ``size`` of each."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        return longer, mix((self._lanes()[self.starts[longer]] & _LANE_MASKS[size]) * _STEP + np.uint64(size))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word. Eight bytes are taken at a time, so most words need one or two steps."""
        lanes = self._lanes()
        left = self.ends - self.starts
        out = mix(left.astype(np.uint64) * _STEP ^ (lanes[self.starts] & _LANE_MASKS[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        at, left = self.starts[more] + 8, left[more] - 8
        while len(more):
            out[more] = mix(out[more] * _STEP ^ (lanes[at] & _LANE_MASKS[np.minimum(left, 8)]))
            on = left > 8
            more, at, left = more[on], at[on] + 8, left[on] - 8
        return out

    def same(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Are these pairs of words equal, byte by byte?"""
        lanes, sizes = self._lanes(), self.ends - self.starts
        out, at = sizes[left] == sizes[right], 0
        on = np.flatnonzero(out)
        while len(on):
            rest = sizes[left[on]] - at
            apart = (lanes[self.starts[left[on]] + at] ^ lanes[self.starts[right[on]] + at]) & _LANE_MASKS[np.minimum(rest, 8)]
            out[on[apart != 0]] = False
            on, at = on[(apart == 0) & (rest > 8)], at + 8
        return out

    def joined(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The kept words of each text joined by single spaces: all bytes, and the bounds of each text."""
        which = np.flatnonzero(kept)
        starts, ends = self.starts[which], self.ends[which].copy()
        text = np.searchsorted(self.bounds, which, side="right")
        ends[:-1] += text[1:] == text[:-1]  # a separator follows every word but the last of a text
        sizes = ends - starts
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        data = self.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        followed = np.flatnonzero(ends > self.ends[which])
        data[bounds[1:][followed] - 1] = 0x20
        return data, bounds[np.searchsorted(which, self.bounds)]


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column of about ``size`` bytes: first row, bytes, and bounds of each row in them.

    Nulls become empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool) -> Words:
    """The words of texts: maximal runs of the bytes in ``kind``, after lower-casing A-Z if ``fold``."""
    if fold:
        data = _FOLD[data]
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    if len(inside):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, the order of the words included.

    Combines by doubling, so the cost grows with the logarithm of ``width``. Windows across two
    texts are included; callers leave those starts out.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, covered, power, power_width = None, 0, hashes, 1
    rest = width
    while rest:
        if rest & 1:
            part = power[covered : covered + count]
            out = part.copy() if out is None else mix(out * _STEP + part)
            covered += power_width
        rest >>= 1
        if rest:
            power = mix(power[:-power_width] * _STEP + power[power_width:])
            power_width *= 2
    return out


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Mask over word positions: does a window of ``width`` words of one text start here?"""
    mask = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    counts = np.diff(bounds)
    fits = counts >= width
    np.add.at(mask, bounds[:-1][fits], 1)
    np.add.at(mask, bounds[1:][fits] - width + 1, -1)
    return np.cumsum(mask[:-1]) > 0


def text_of_word(bounds: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
