"""Blocks of documents that look their keys up across the whole corpus.

Finding repeats needs to know, for each of billions of windows, whether the
same window occurs elsewhere.  One row per window would make the shuffle many
times larger than the text.  Instead documents are kept in blocks of a few MB:

1. each block sends its distinct keys, sorted and compressed, to the shards
   that own their ranges (one row per block and shard);
2. each shard compares the keys of all blocks and answers with a few bits each;
3. the answers return to the block, which reads them in the order it asked.

A key that a third of all documents share reaches its shard once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.catalog import session_conf
from chatlake.sources.workspace import materialize

BLOCK_BYTES = 2 << 20
_QUESTION = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()),
                       ("extra", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("answer", pa.binary())])


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array byte plane by byte plane: planes that hardly vary take no room."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def widen(packed: bytes, dtype) -> np.ndarray:
    """The array that ``squeeze`` was given."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).reshape(-1)


def cuts(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0)
                     .to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, to
        at = to


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store the documents as compressed blocks: ``block, n_bytes, payload``.

    A block's documents are in the order of their ids, NULL last.  The block
    numbers are stored with the blocks, so every later pass sees the same ones
    whatever executors come and go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, to in cuts(batch.column(1), block_bytes):
                part = batch.slice(at, to - at)
                part = part.take(pc.sort_indices(part, sort_keys=[("doc_id", "ascending")]))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                payload = zstandard.ZstdCompressor(level=1).compress(sink.getvalue())
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "n_bytes": [part.nbytes], "payload": [payload]})
                number += 1

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    # Texts can be long: hand the workers few at a time.
    with session_conf(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        return materialize(rows.mapInArrow(run, "block long, n_bytes long, payload binary"))


def unpack(payload: bytes) -> pa.RecordBatch:
    """The documents of one block: ``doc_id, text``."""
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(payload)).read_next_batch()


def _shard_of(keys: np.ndarray, bits: int, shards: int) -> np.ndarray:
    top = (keys << np.uint64(64 - bits)) >> np.uint64(32)
    return (top * np.uint64(shards)) >> np.uint64(32)


def questions(block: int, keys: np.ndarray, extra: np.ndarray, shards: int, bits: int = 64,
              first_shard: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows that send sorted ``keys`` (below ``2**bits``) to the shards owning their ranges."""
    bounds = np.searchsorted(_shard_of(keys, bits, shards), np.arange(shards + 1, dtype=np.uint64))
    asked = np.flatnonzero(np.diff(bounds))
    if len(asked):
        steps = np.diff(keys, prepend=keys[:1] * np.uint64(0))
        columns: list[list] = [[], [], [], []]
        for s in asked:
            at, to = bounds[s], bounds[s + 1]
            part = steps[at:to].copy()
            part[0] = keys[at]
            for column, value in zip(columns, (first_shard + int(s), block, squeeze(part),
                                               squeeze(extra[at:to]))):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _QUESTION)],
                                         schema=_QUESTION)


def ask(blocks: DataFrame, question: Callable[..., Iterator[pa.RecordBatch]],
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        extra_type, answer_type, name: str) -> DataFrame:
    """``blocks`` with a column ``name`` holding the answers to each block's questions.

    ``question(row)`` gets a block's columns as a dict and yields ``questions``;
    ``answer(keys, extra, sender)`` sees the keys of one shard from all blocks
    and returns one value each.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from question({c: batch.column(c)[i].as_py() for c in batch.schema.names})

    def reply(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [np.cumsum(widen(k.as_py(), np.uint64), dtype=np.uint64) for k in rows["keys"]]
        extra = [widen(k.as_py(), extra_type) for k in rows["extra"]]
        lengths = [len(k) for k in keys]
        values = answer(np.concatenate(keys), np.concatenate(extra),
                        np.repeat(np.arange(len(keys), dtype=np.int64), lengths))
        parts = np.split(values.astype(answer_type), np.cumsum(lengths)[:-1])
        return pa.table([rows["block"], rows["shard"], [squeeze(p) for p in parts]],
                        schema=_ANSWER)

    sent = blocks.mapInArrow(send, "shard long, block long, keys binary, extra binary")
    answers = (sent.groupBy("shard").applyInArrow(reply, "block long, shard long, answer binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "answer")))
                                     .alias(name)))
    return blocks.join(answers, "block", "left")


def answers_of(row: dict, name: str, answer_type) -> np.ndarray:
    """A block's answers, in the order of the keys that it sent."""
    parts = [widen(a["answer"], answer_type) for a in row[name] or []]
    return np.concatenate(parts) if parts else np.zeros(0, answer_type)


def per_block(blocks: DataFrame, work: Callable[[dict], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` on each block's columns, as a DataFrame of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield work({c: batch.column(c)[i].as_py() for c in batch.schema.names})

    return blocks.mapInArrow(run, schema)


def size_of(blocks: DataFrame) -> tuple[int, int]:
    """Number of blocks and bytes of text, at least 1 each."""
    row = blocks.agg(F.count(F.lit(1)), F.sum("n_bytes")).first()
    return max(1, row[0]), max(1, row[1] or 0)
