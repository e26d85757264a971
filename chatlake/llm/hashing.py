"""Vectorised 64-bit identifiers of words and of windows over words or bytes.

Texts come as Arrow string columns: one data buffer and the documents' offsets.
Everything here works on whole buffers, a slice at a time, so the memory used
beyond the text itself stays bounded however long a document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 20
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the documents' offsets into them (NULL: an empty text)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if column.offset:
        column = pa.concat_arrays([column])
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for each ordered pair."""
    x = a * np.uint64(0xC2B2AE3D27D4EB4F)
    x += b
    return mix(x)


def window_ids(ids: np.ndarray, length: int, unit: int = 1) -> np.ndarray:
    """Identifiers of all windows of ``length`` units from those of ``unit`` units.

    An identifier of twice the length comes from the one at a position and the
    one at the offset where it ends, again and again.
    """
    size = unit
    while size < length:
        step = min(size, length - size)
        if len(ids) <= step:
            return ids[:0]
        ids = combine(ids[:-step], ids[step:])
        size += step
    return ids


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every run of bytes other than ASCII white space."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    gap = WHITESPACE[data]
    inside = ~gap
    first = inside.copy()
    first[1:] &= gap[:-1]
    last = inside
    last[:-1] &= gap[1:]
    # A document's first and last byte bound a word too.
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = ~gap[heads]
    last[tails] = ~gap[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit identifier for each word, from its bytes alone."""
    out = np.empty(len(starts), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SLICE, side="right")))
        part = data[low:ends[to - 1]]
        if len(part) >= len(power):
            size = max(len(part), min(_SLICE, len(data))) + 1
            power, inverse = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            power[0] = inverse[0] = 1
            np.cumprod(power, out=power)
            np.cumprod(inverse, out=inverse)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[:len(part)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


def distinct(keys: np.ndarray, bits: int = 64, stable: bool = False) -> tuple:
    """Distinct keys in order, each row's place among them, their counts and some row of each.

    ``bits`` bounds the keys.  With ``stable``, the row of each key is its first.
    """
    places = len(keys).bit_length()
    if bits + places <= 64:
        # Sorting key and place as one number is faster than sorting places by key.
        both = np.sort(keys << np.uint64(places) | np.arange(len(keys), dtype=np.uint64))
        order = (both & np.uint64((1 << places) - 1)).astype(np.int64)
        keys = both >> np.uint64(places)
    else:
        order = np.argsort(keys, kind="stable" if stable else None)
        keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    return keys[heads], inverse, np.diff(np.append(heads, len(keys))), order[heads]
