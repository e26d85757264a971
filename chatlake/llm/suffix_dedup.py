"""Remove every long byte string that occurs more than once.

Suffixes are grouped as in bucket-pointer refinement: buckets by their first
bytes are refined by the bucket identifiers at later offsets, and each refined
identifier serves again for the next, doubled length (8, 16, 32, ... bytes).
Full sorting isn't needed, only which suffixes agree in their first ``length``
bytes, so refinement stops there and drops buckets that are known to hold one
suffix.

To test few suffixes against the whole corpus, every string of ``length`` bytes
is represented by its smallest 64-byte bucket.  Equal strings share it, so:

1. blocks ask which of these buckets are shared (about 1.5 % of all positions),
   sorted by the identifier of the whole stretch that the bucket represents;
2. only in buckets where some stretch has no equal do the single positions ask
   with their fully refined identifier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlake.llm import exchange
from chatlake.llm.hashing import combine, distinct, mix, text_buffer, window_ids

_SLICE = 1 << 18
_SEED = 64
_PLACE = np.uint64(20)  # low bits of a seed bucket that give way to its position in the slice
_UNIQUE, _REPEATED, _MIXED = range(3)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """Runs of neighbouring strings that share their smallest seed bucket.

    Yields for each slice of the text: its first position, the refined
    identifiers of its positions, and the runs' first and last positions,
    buckets and identifiers.
    """
    inside = np.zeros(len(data), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        inside[start:max(start, end - length + 1)] = True
    for low in range(0, len(data) - length + 1, _SLICE):
        part = data[low:low + _SLICE + length - 1]
        grams = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        seeds = window_ids(mix(grams), _SEED, unit=8)
        ids = window_ids(seeds, length, unit=_SEED)
        places = np.arange(len(seeds), dtype=np.uint64)
        bucket = _smallest((seeds >> _PLACE << _PLACE) | places, length - _SEED + 1)
        valid = inside[low:low + len(ids)]
        change = np.ones(len(ids) + 1, bool)
        change[1:-1] = (bucket[1:] != bucket[:-1]) | (valid[1:] != valid[:-1])
        heads = np.flatnonzero(change[:-1] & valid)
        tails = np.flatnonzero(change[1:] & valid)
        whole = combine(combine(ids[heads], ids[tails]), (tails - heads).astype(np.uint64))
        yield low, ids, heads, tails, bucket[heads] >> _PLACE, whole >> np.uint64(16)


def _inspect(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple:
    """The block's distinct (bucket, stretch) pairs, and which of them each run has."""
    runs = [(b, w) for *_, b, w in _stretches(data, offsets, length)]
    if not runs:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    buckets, wholes = (np.concatenate(x) for x in zip(*runs))
    order = np.lexsort((wholes, buckets))
    buckets, wholes = buckets[order], wholes[order]
    new = np.ones(len(order), bool)
    new[1:] = (buckets[1:] != buckets[:-1]) | (wholes[1:] != wholes[:-1])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(new) - 1
    several = np.diff(np.append(np.flatnonzero(new), len(order))) > 1
    return buckets[new], wholes[new] << np.uint64(1) | several.astype(np.uint64), inverse


def _refine(buckets: np.ndarray, extra: np.ndarray, _: np.ndarray) -> np.ndarray:
    """What is known of each bucket once its stretches are sorted."""
    if not len(buckets):
        return np.zeros(0, np.uint8)
    order = np.lexsort((extra, buckets))
    b, whole, several = buckets[order], extra[order] >> np.uint64(1), extra[order] & np.uint64(1)
    same = (b[1:] == b[:-1]) & (whole[1:] == whole[:-1])
    repeated = several.astype(bool)
    # A stretch repeats if it has an equal neighbour, or if one block holds several.
    repeated[1:] |= same
    repeated[:-1] |= same
    heads = np.flatnonzero(np.append(True, b[1:] != b[:-1]))
    sizes = np.diff(np.append(heads, len(b)))
    every = np.logical_and.reduceat(repeated, heads)
    state = np.where(every, _REPEATED, np.where(sizes > 1, _MIXED, _UNIQUE))
    out = np.empty(len(b), np.uint8)
    out[order] = np.repeat(state, sizes)
    return out


def _shared(keys: np.ndarray, several: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, inverse, counts, _ = distinct(keys)
    shared = counts > 1
    shared[inverse[several > 0]] = True
    return shared[inverse]


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Each text's bytes without those covered by a string that also starts elsewhere.

    Strings are ``length`` bytes (at least 64) of one document's UTF-8 text; all
    occurrences go, the first included, and all are judged on the input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the
    remaining bytes, which may cut a character) and ``removed`` (the start and
    end of each removed run).  NULL, empty and short texts keep all they have;
    rows that share an id are separate texts.  Other columns are ignored.
    Strings are compared by 64-bit identifiers.
    """
    if length < _SEED:
        raise ValueError(f"length must be at least {_SEED}")
    blocks = exchange.pack(docs, id_column, text_column)
    shards = -(-exchange.size_of(blocks)[0] // 4)

    def buckets(row):
        keys, extra, _ = _inspect(*text_buffer(exchange.unpack(row["payload"])["text"]), length)
        yield from exchange.questions(row["block"], keys, extra, shards, 64 - int(_PLACE))

    def resolve(row):
        """Positions known to repeat, and those that must ask, with their identifiers."""
        docs = exchange.unpack(row["payload"])
        data, offsets = text_buffer(docs["text"])
        _, _, inverse = _inspect(data, offsets, length)
        states = exchange.answers_of(row, "buckets", np.uint8)[inverse]
        repeats, open_ids, open_places = np.zeros(len(data), np.int32), [], []
        at = 0
        for low, ids, heads, tails, *_ in _stretches(data, offsets, length):
            state = states[at:at + len(heads)]
            at += len(heads)
            here = np.zeros(len(ids) + 1, np.int8)
            here[heads] += state.astype(np.int8)
            here[tails + 1] -= state.astype(np.int8)
            here = np.cumsum(here[:-1], dtype=np.int8)
            repeats[low:low + len(ids)] = here == _REPEATED
            places = np.flatnonzero(here == _MIXED)
            open_ids.append(ids[places])
            open_places.append(places + low)
        none = np.zeros(0, np.int64)
        return (docs, data, offsets, repeats, np.concatenate(open_places or [none]),
                distinct(np.concatenate(open_ids or [none.astype(np.uint64)])))

    def positions(row):
        *_, (keys, _, counts, _) = resolve(row)
        yield from exchange.questions(row["block"], keys, (counts > 1).astype(np.uint8), shards)

    def cut(row):
        docs, data, offsets, repeats, places, (_, inverse, _, _) = resolve(row)
        repeats[places] = exchange.answers_of(row, "positions", np.uint8)[inverse]
        started = np.cumsum(repeats, dtype=np.int32)
        covered = started.copy()
        covered[length:] -= started[:-length]
        covered = covered > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = covered[1:] != covered[:-1]
        edge[[0, -1]] = True
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        runs = np.flatnonzero(covered[edges[:-1]]) if len(data) else np.zeros(0, np.int64)
        starts, ends = edges[runs], edges[runs + 1] if len(runs) else edges[:0]
        of = np.searchsorted(starts, offsets)
        owner = np.repeat(np.arange(docs.num_rows), np.diff(of))
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - offsets[owner], pa.int64()),
             pa.array(ends - offsets[owner], pa.int64())], names=["start", "end"])
        kept = [data[a:b][~covered[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.RecordBatch.from_arrays(
            [docs["doc_id"], pa.array(np.diff(offsets), pa.int64()), pa.array(kept, pa.binary()),
             pa.ListArray.from_arrays(pa.array(of, pa.int32()), spans)],
            names=["doc_id", "n_bytes", "kept", "removed"])

    refined = exchange.ask(blocks, buckets, _refine, np.uint64, np.uint8, "buckets")
    settled = exchange.ask(refined, positions, _shared, np.uint8, np.uint8, "positions")
    return exchange.per_block(settled, cut, "doc_id long, n_bytes long, kept binary, "
                                            "removed array<struct<start: long, end: long>>")
