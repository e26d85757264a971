"""Remove passages of repeated words, keeping their first occurrence.

A count-min sketch goes first.  Each block of documents sketches its windows,
the sketches are merged cell by cell, and a window's estimate is the smaller of
its two cells.  An estimate is never too low, so a window estimated to occur
once does occur once, and only the others are grouped by their exact identifier.
The sketch has about one cell per byte of text in each of its two rows and is
spread over all shards, so its error stays the same at any corpus size.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlake.llm import exchange
from chatlake.llm.hashing import distinct, mix, text_buffer, window_ids, word_ids, words

_ROWS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))


def _windows(payload: bytes, window: int):
    """A block's documents, their words' document numbers, and its windows: first word and id."""
    docs = exchange.unpack(payload)
    data, offsets = text_buffer(docs["text"])
    starts, ends, owner = words(data, offsets)
    ids = window_ids(word_ids(data, starts, ends), window)
    within = np.flatnonzero(owner[:len(ids)] == owner[window - 1:][:len(ids)])
    return docs, owner, within, ids[within]


def _cells(ids: np.ndarray, bits: int) -> list[tuple]:
    """For each sketch row the distinct cells of the windows."""
    return [distinct(mix(ids ^ row) >> np.uint64(64 - bits), bits) for row in _ROWS]


def _repeated_cells(keys: np.ndarray, several: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Whether each cell was hit twice or more by all blocks together."""
    _, inverse, counts, _ = distinct(keys)
    repeated = counts > 1
    repeated[inverse[several > 0]] = True
    return repeated[inverse]


def _first_holders(keys: np.ndarray, doc_ids: np.ndarray, sender: np.ndarray) -> np.ndarray:
    """Whether each sender holds the first occurrence of the window that it asks about."""
    order = np.lexsort((sender, doc_ids, keys))
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[first]] = True
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Each document's text without the words covered by an earlier-seen window.

    A window is ``window`` consecutive words of one document; it goes when the
    same words also start earlier, that is in a document with a smaller id or
    earlier in the same one.  All windows are judged on the input.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words, joined
    by one space), ``n_words`` and ``n_removed``.  A NULL or empty text gives an
    empty text and zeros; a NULL id comes after all others; rows sharing an id
    come in a fixed order.  Other columns of ``docs`` are ignored.  Windows are
    compared by 64-bit identifiers.
    """
    blocks = exchange.pack(docs, id_column, text_column)
    n_blocks, n_bytes = exchange.size_of(blocks)
    shards = -(-n_blocks // 8)
    bits = max(16, (n_bytes - 1).bit_length())

    def sketch(row):
        _, _, _, ids = _windows(row["payload"], window)
        for i, (cells, _, counts, _) in enumerate(_cells(ids, bits)):
            yield from exchange.questions(row["block"], cells, (counts > 1).astype(np.uint8),
                                          shards, bits, first_shard=i * shards)

    def suspects(row):
        """The windows that the merged sketch estimates to be repeated."""
        docs, owner, first_word, ids = _windows(row["payload"], window)
        (a, in_a, _, _), (_, in_b, _, _) = _cells(ids, bits)
        repeated = exchange.answers_of(row, "estimates", np.uint8).astype(bool)
        likely = repeated[in_a] & repeated[len(a) + in_b] if len(ids) else np.zeros(0, bool)
        return docs, owner, first_word[likely], distinct(ids[likely], stable=True)

    def group(row):
        docs, owner, first_word, (keys, _, _, first) = suspects(row)
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        yield from exchange.questions(row["block"], keys, doc_ids[owner[first_word[first]]], shards)

    def cut(row):
        docs, owner, first_word, (_, inverse, _, first) = suspects(row)
        keep = np.zeros(len(first_word), bool)
        keep[first] = exchange.answers_of(row, "firsts", np.uint8).astype(bool)
        covered = np.zeros(len(owner) + 1, np.int32)
        gone = first_word[~keep]
        np.add.at(covered, gone, 1)
        np.add.at(covered, gone + window, -1)
        kept = np.cumsum(covered[:-1]) == 0
        bounds = np.searchsorted(owner, np.arange(docs.num_rows + 1))
        texts, removed = [], []
        for i, text in enumerate(docs["text"]):
            mine = kept[bounds[i]:bounds[i + 1]]
            tokens = (text.as_py() or "").encode().split()
            removed.append(len(mine) - int(mine.sum()))
            texts.append(b" ".join(compress(tokens, mine.tolist()) if removed[-1] else tokens))
        return pa.RecordBatch.from_arrays(
            [docs["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])

    estimated = exchange.ask(blocks, sketch, _repeated_cells, np.uint8, np.uint8, "estimates")
    grouped = exchange.ask(estimated, group, _first_holders, np.int64, np.uint8, "firsts")
    return exchange.per_block(grouped, cut,
                              "doc_id long, text string, n_words long, n_removed long")
