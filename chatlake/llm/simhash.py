"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two 64-bit fingerprints at most ``max_bits`` apart agree, up to their share of
the differing bits, in at least one of a few bands.  In each band the codewords
of a Hamming code, which covers every value within one bit, are the anchors: a
fingerprint lives at its nearest anchor and is also sent to every anchor within
the covering radius plus the band's share.  Any two close fingerprints meet
there, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatlake.llm.components import smallest_reachable
from chatlake.sources.workspace import materialize

_CODE_BITS = 15  # the perfect Hamming code with 4 check bits: covering radius 1
_RADIUS = 1
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles, each hashed with XXH64; 0 without a word.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; fewer words than ``shingle`` count as one shingle.  A bit is set
    if more than half of all shingles, repeats included, have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], seed)
                          for s, e in zip(starts[:n].tolist(), last.tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _bands(max_bits: int) -> list[tuple[int, int, int]]:
    """First bit, width and share of the differing bits of each band."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a, max_bits // n) for a, b in zip(edges, edges[1:])]


def _patterns(width: int, reach: int) -> dict[int, list[tuple[int, bool]]]:
    """By syndrome, the bit patterns that lead from a value to every anchor within ``reach``.

    The flag marks the way to the nearest anchor.
    """
    code, free = min(_CODE_BITS, width), range(min(_CODE_BITS, width), width)
    out: dict[int, list[tuple[int, bool]]] = {s: [] for s in range(_CODE_BITS + 1)}
    for weight in range(reach + 1):
        for bits in combinations(range(code), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= b + 1
            flips = sum(1 << b for b in bits)
            for more in range(reach - weight + 1):
                for extra in combinations(free, more):
                    out[syndrome].append((flips | sum(1 << b for b in extra),
                                          weight <= _RADIUS and not more))
    return out


def _to_anchors(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row numbers, anchors and home flags of all fingerprints, band by band."""
    for number, (first, width, share) in enumerate(_bands(max_bits)):
        value = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        syndrome = np.zeros(len(value), np.int64)
        for b in range(min(_CODE_BITS, width)):
            syndrome ^= ((value >> np.uint64(b)) & np.uint64(1)).astype(np.int64) * (b + 1)
        for s, ways in _patterns(width, _RADIUS + share).items():
            rows = np.flatnonzero(syndrome == s)
            flips = np.array([w[0] for w in ways], np.uint64)
            anchors = (value[rows][:, None] ^ flips) | np.uint64(number << 56)
            yield (np.repeat(rows, len(ways)), anchors.reshape(-1).astype(np.int64),
                   np.tile([w[1] for w in ways], len(rows)))


class _Groups:
    """Union-find over row numbers, fed with arrays of pairs."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def _links(rows: pa.Table, max_bits: int) -> pa.Table:
    """Links that connect all close fingerprints of some anchors, one a row at most."""
    anchor, home = rows["anchor"].to_numpy(), rows["home"].to_numpy()
    order = np.lexsort((~home, anchor))
    anchor, home = anchor[order], home[order]
    prints = rows["print"].to_numpy()[order].view(np.uint64)
    node = rows["node"].to_numpy()[order]
    start = np.searchsorted(anchor, anchor)
    homes = np.append(0, np.cumsum(home))
    at_home = homes[np.searchsorted(anchor, anchor, side="right")] - homes[start]
    groups = _Groups(len(anchor))
    done = np.append(0, np.cumsum(at_home))
    low = 0
    while low < len(anchor):
        high = max(low + 1, int(np.searchsorted(done, done[low] + _PAIRS_AT_ONCE, "right")) - 1)
        visitor = np.repeat(np.arange(low, high), at_home[low:high])
        host = start[visitor] + np.arange(len(visitor)) - (done[visitor] - done[low])
        close = np.bitwise_count(prints[visitor] ^ prints[host]) <= max_bits
        groups.join(visitor[close], host[close])
        low = high
    root = groups.root
    linked = node != node[root]
    return pa.table({"a": node[linked], "b": node[root][linked]})


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``max_bits`` apart, the document's own included.  Equal fingerprints
    are compared once, so exact copies cost one row however many there are.
    Texts without a word share the fingerprint 0.  A row with a NULL id belongs
    to the component of its fingerprint's other rows, or has a NULL one.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    marked = materialize(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                     prints(F.col(text_column).cast("string")).alias("print")))
    nodes = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("node")))
    shards = max(16, nodes.count() // 20_000)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["node"].to_numpy()
            own = batch["print"].to_numpy()
            for rows, anchors, home in _to_anchors(own.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_pydict({"anchor": anchors, "home": home,
                                                  "print": own[rows], "node": node[rows]})

    met = (nodes.where("node IS NOT NULL").repartition(F.col("node"))
           .mapInArrow(spread, "anchor long, home boolean, print long, node long")
           .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))))
    links = met.groupBy("shard").applyInArrow(lambda rows: _links(rows, max_bits),
                                              "a long, b long")
    reached = smallest_reachable(links)
    classes = (nodes.join(reached, "node", "left")
               .select("print", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(classes, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
