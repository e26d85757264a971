"""Score documents by perplexity under a modified Kneser-Ney model of trusted text.

The model holds words and pairs of neighbouring words, so it grows with the
trusted text and is spread over shards; no task and no driver ever has all of it.
Blocks of trusted text add up their counts before they send them (see
``exchange``), and of the blocks that hold a pair one speaks for it, which counts
its different neighbours without a row per pair.

A text's log probability is a sum over its words and pairs: each seen one adds a
value of its own, unseen ones add nothing.  A guide of fixed size goes to all tasks:
the values of the most frequent words and pairs, and a bitmap that rules out most
unseen ones.  Documents send only what is left to the shards, and get back one
partial sum from each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm import exchange
from chatlake.llm.hashing import WHITESPACE, combine, distinct, text_buffer, word_ids
from chatlake.operators.joins import sent_if_few
from chatlake.sources.catalog import session_conf
from chatlake.sources.workspace import materialize

# Stands between texts: it comes before the first word and after the last.
_BOUNDARY = np.uint64(0x452821E638D01377)
_SHARD_BYTES = 32 << 20
# Entries and bits of the guide: at most 12 MB and 16 MB.
_FREQUENT = 1_000_000
_MAP_BITS, _SLICE_BITS = 27, 20
# White space, signs, and all that makes up words.
_KINDS = np.where(WHITESPACE, 0, 1).astype(np.uint8)
_KINDS[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 2
_WIDE = 0xE3  # first bytes from here on begin signs of scripts without blanks

# A word's count, its different predecessors, and its followers seen once, twice and more often.
_WORD = np.dtype([("n", "i8"), ("before", "i8"), ("once", "i8"), ("twice", "i8"), ("more", "i8"),
                  ("speaks", "i8")])
_ENTRY = np.dtype([("value", "f4"), ("often", "u1")])
_USE = np.dtype([("doc", "u4"), ("n", "u4")])
_SENT = "shard long, block long, keys binary, extra binary"


@dataclass
class WordModel:
    """The values of words and pairs in shards, the guide to them, and what each word adds."""

    entries: DataFrame
    guide: Broadcast
    unseen: float
    shards: int


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the pairs that they begin, and their documents' places.

    Each document starts with the boundary, which also follows its last word.
    """
    data, offsets = text_buffer(column)
    docs = np.arange(len(column))
    kinds = _KINDS[data]
    new = data >= _WIDE
    new[1:] |= kinds[1:] != kinds[:-1]
    new[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    filled = kinds[starts] > 0
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    at = np.searchsorted(owner, docs)
    words = np.insert(word_ids(data, starts, ends), at, _BOUNDARY)
    return words, combine(words, np.roll(words, -1)), np.insert(owner, at, docs)


def _add_pairs(keys: np.ndarray, n: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Twice each pair's count over all blocks, and 1 more for the block that speaks for it."""
    _, inverse, _, some = distinct(keys)
    out = 2 * np.bincount(inverse, n).astype(np.int64)[inverse]
    out[some] += 1
    return out


def _add_words(keys: np.ndarray, seen: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, inverse, _, some = distinct(keys)
    out = np.zeros(len(keys), _WORD)
    for name in ("n", "before", "once", "twice", "more"):
        out[name] = np.bincount(inverse, seen[name]).astype(np.int64)[inverse]
    out["speaks"][some] = 1
    return out


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4.

    Where too little text gives no sound estimates, they are 0.5, 1 and 1.5.
    """
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        if np.all(found[1:] > 0):
            return found
    return np.array([0, 0.5, 1, 1.5])


def fit(docs: DataFrame, shards: int, keep_single: bool = False, frequent: int = _FREQUENT,
        text_column: str = "text") -> WordModel:
    """Learn from all of ``docs``.

    Unless ``keep_single``, pairs seen once are pruned: their whole count goes to unseen
    followers.  They are most of the pairs and say least.
    """
    def counted(row):
        words, pairs, _ = _grams(exchange.unpack(row["payload"])["text"])
        return distinct(words), distinct(pairs)

    def ask_pairs(row):
        _, (keys, _, n, _) = counted(row)
        yield from exchange.questions(row["block"], keys, n.astype(np.int64), shards)

    def ask_words(row):
        (words, place, n, _), (_, _, _, at) = counted(row)
        answer = exchange.answers_of(row, "pairs", np.int64)
        new, count = at[answer % 2 == 1], answer[answer % 2 == 1] // 2
        seen = np.zeros(len(words), _WORD)
        seen["n"] = n
        seen["before"] = np.bincount(np.roll(place, -1)[new], minlength=len(words))
        for name, which in (("once", count == 1), ("twice", count == 2), ("more", count > 2)):
            seen[name] = np.bincount(place[new[which]], minlength=len(words))
        yield from exchange.questions(row["block"], words, seen, shards)

    def totals(row):
        """How many pairs, and words by their predecessors, have counts of 1 to 4, and any."""
        answer = exchange.answers_of(row, "pairs", np.int64)
        words = exchange.answers_of(row, "words", _WORD)
        found = [*_sizes(answer[answer % 2 == 1] // 2), *_sizes(words["before"][words["speaks"] == 1])]
        return pa.RecordBatch.from_arrays([pa.array([n]) for n in found], names=names)

    blocks = exchange.pack(docs, text_column=text_column)
    known = exchange.ask(blocks, ask_pairs, _add_pairs, np.int64, np.int64, "pairs")
    known = materialize(exchange.ask(known, ask_words, _add_words, _WORD, _WORD, "words"))
    names = [f"{kind}{i}" for kind in ("pairs", "words") for i in range(5)]
    sums = exchange.per_block(known, totals, ", ".join(f"{n} long" for n in names))
    sums = [n or 0 for n in sums.agg(*[F.sum(n) for n in names]).first()]
    n_pairs, n_words = max(1, sums[4]), sums[9]
    off_pairs, off_words = discounts(*sums[:4]), discounts(*sums[5:9])
    if not keep_single:
        off_pairs[1] = 1
    # What is taken off words is shared by all of them and one unknown word.
    taken = off_words[1] * sums[5] + off_words[2] * sums[6] + off_words[3] * (n_words - sums[5] - sums[6])
    unseen = taken / n_pairs / (n_words + 1) if n_words else 1.0

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (words, place, _, _), (pairs, _, _, at) = counted(row)
                seen = exchange.answers_of(row, "words", _WORD)
                before = seen["before"]
                lower = (before - off_words[np.minimum(before, 3)]) / n_pairs + unseen
                left = (off_pairs[1] * seen["once"] + off_pairs[2] * seen["twice"]
                        + off_pairs[3] * seen["more"]) / seen["n"]
                answer = exchange.answers_of(row, "pairs", np.int64)
                mine = (answer % 2 == 1) & (answer // 2 > (0 if keep_single else 1))
                first, second = place[at[mine]], np.roll(place, -1)[at[mine]]
                count = answer[mine] // 2
                higher = (count - off_pairs[np.minimum(count, 3)]) / seen["n"][first]
                spoken = seen["speaks"] == 1
                keys = np.concatenate([words[spoken], pairs[mine]])
                entries = np.zeros(len(keys), _ENTRY)
                entries["value"] = np.concatenate([np.log(lower / unseen * left)[spoken],
                                                   np.log1p(higher / (left[first] * lower[second]))])
                entries["often"] = np.minimum(255, 8 * np.log2(np.concatenate([seen["n"][spoken], count])))
                order = np.argsort(keys)
                yield from exchange.questions(-1, keys[order], entries[order], shards)

    entries = materialize(known.mapInArrow(values, _SENT))
    return WordModel(entries, docs.sparkSession.sparkContext.broadcast(_guide(entries, frequent)),
                     float(np.log(unseen)), shards)


def _sizes(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [*map(int, np.bincount(np.minimum(counts, 5), minlength=6)[1:5]), len(counts)]


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys and entries of all the model's rows in a batch."""
    keys = [np.cumsum(exchange.widen(k.as_py(), np.uint64), dtype=np.uint64) for k in batch["keys"]]
    extra = [exchange.widen(e.as_py(), _ENTRY) for e in batch["extra"]]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, _ENTRY), *extra])


def _guide(entries: DataFrame, frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent keys in order, their values, and a bitmap of the leading bits of all.

    Its size is fixed, however large the model is.
    """
    def classes(batches):
        for batch in batches:
            n = np.bincount(_unpacked(batch)[1]["often"], minlength=256)
            yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(n)], names=["often", "n"])

    def chosen(batches):
        for batch in batches:
            keys, entry = _unpacked(batch)
            top = entry["often"] >= least
            yield pa.RecordBatch.from_arrays([pa.array([keys[top].tobytes()], pa.binary()), pa.array(
                [entry["value"][top].tobytes()], pa.binary())], names=["keys", "value"])

    def leading(batches):
        for batch in batches:
            bits = np.unique(_unpacked(batch)[0] >> np.uint64(64 - _MAP_BITS))
            part = (bits >> np.uint64(_SLICE_BITS)).astype(np.int64)
            heads = np.flatnonzero(np.diff(part, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[heads]), pa.array([exchange.squeeze(np.diff(p, prepend=p[:1] * np.uint64(0)))
                                                  for p in np.split(bits, heads[1:]) if len(p)], pa.binary())],
                names=["part", "bits"])

    def merged(rows: pa.Table) -> pa.Table:
        found = np.zeros(1 << _SLICE_BITS, bool)
        for bits in rows["bits"]:
            at = np.cumsum(exchange.widen(bits.as_py(), np.uint64), dtype=np.uint64)
            found[at & np.uint64(len(found) - 1)] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(found).tobytes()], pa.binary())})

    sizes = dict(entries.mapInArrow(classes, "often long, n long").groupBy("often").sum("n").collect())
    least, total = 256, 0
    while least and total + sizes.get(least - 1, 0) <= frequent:
        least -= 1
        total += sizes.get(least, 0)
    rows = entries.mapInArrow(chosen, "keys binary, value binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    value = np.frombuffer(b"".join(r["value"] for r in rows), np.float32)
    order = np.argsort(keys)
    bitmap = np.zeros((1 << _MAP_BITS - _SLICE_BITS, 1 << _SLICE_BITS - 3), np.uint8)
    for r in (entries.mapInArrow(leading, "part long, bits binary").groupBy("part")
              .applyInArrow(merged, "part long, bits binary").collect()):
        bitmap[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return keys[order], value[order], bitmap.reshape(-1)


def _look_up(guide: tuple, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of sorted ``keys`` as far as the guide has them, and which to ask the shards for."""
    known, value, bitmap = guide
    found = np.zeros(len(keys), np.float32)
    ask = np.ones(len(keys), bool)
    if len(known):
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        found[hit] = value[at[hit]]
        ask = ~hit
    bit = keys >> np.uint64(64 - _MAP_BITS)
    ask &= (bitmap[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8) & 128) > 0
    return found, ask


def _partial_sums(rows: pa.Table) -> pa.Table:
    """What one shard's words and pairs add to the documents of each block."""
    rows = rows.to_pylist()
    if rows[0]["shard"] < 0:
        return pa.table({"block": [r["block"] for r in rows], "about": [r["extra"] for r in rows],
                         "sums": pa.nulls(len(rows), pa.binary())})
    unpacked = [(r["block"], np.cumsum(exchange.widen(r["keys"], np.uint64), dtype=np.uint64),
                 exchange.widen(r["extra"], _ENTRY if r["block"] < 0 else _USE)) for r in rows]
    model = [(keys, entry["value"]) for block, keys, entry in unpacked if block < 0]
    known = np.concatenate([k for k, _ in model] or [np.zeros(0, np.uint64)])
    order = np.argsort(known)
    known = known[order]
    value = np.concatenate([v for _, v in model] or [np.zeros(0, np.float32)])[order]
    blocks, sums = [], []
    for block, keys, use in unpacked:
        if block >= 0 and len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            blocks.append(block)
            sums.append(exchange.squeeze(np.bincount(
                use["doc"][hit], value[at[hit]] * use["n"][hit].astype(float)).astype(np.float32)))
    return pa.table({"block": pa.array(blocks, pa.int64()),
                     "about": pa.nulls(len(blocks), pa.binary()), "sums": pa.array(sums, pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """The documents of one block with their perplexities."""
    about = next(a.as_py() for a in rows["about"] if a.is_valid)
    docs = pa.ipc.open_stream(about).read_next_batch()
    total = docs["sum"].to_numpy().copy()
    for packed in rows["sums"].drop_null():
        part = exchange.widen(packed.as_py(), np.float32)
        total[:len(part)] += part
    n = docs["n"].to_numpy()
    return pa.table([docs["doc_id"], docs["lang"], pa.array(np.exp(-total / n), mask=n == 1)],
                    names=["doc_id", "lang", "perplexity"])


def perplexities(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id, lang, perplexity`` per word for each of ``docs`` (NULL for one without any)."""
    guide, unseen, shards = model.guide, model.unseen, model.shards

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in exchange.cuts(batch.column(2), exchange.BLOCK_BYTES):
                part = batch.slice(low, high - low)
                words, pairs, owner = _grams(part.column(2))
                n = np.bincount(owner, minlength=part.num_rows)
                keys = np.concatenate([words, pairs])
                order = np.argsort(keys, kind="stable")
                keys, doc = keys[order], np.tile(owner, 2)[order]
                heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])))
                use = np.zeros(len(heads), _USE)
                use["doc"], use["n"] = doc[heads], np.diff(np.append(heads, len(keys)))
                keys = keys[heads]
                value, ask = _look_up(guide.value, keys)
                total = n * unseen + np.bincount(use["doc"], value * use["n"].astype(float), len(n))
                yield from exchange.questions(number, keys[ask], use[ask], shards)
                sink = pa.BufferOutputStream()
                about = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(n),
                                                    pa.array(total)], names=["doc_id", "lang", "n", "sum"])
                with pa.ipc.new_stream(sink, about.schema) as writer:
                    writer.write_batch(about)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - number]), pa.array([number]), pa.array([None], pa.binary()),
                     pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    names=["shard", "block", "keys", "extra"])
                number += 1

    sent = docs.select("doc_id", "lang", "text").mapInArrow(
        send, _SENT)
    return (sent.union(model.entries).groupBy("shard")
            .applyInArrow(_partial_sums, "block long, about binary, sums binary")
            .groupBy("block").applyInArrow(_add_up, "doc_id long, lang string, perplexity double"))


def classify(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.01,
             slack: float = 1.2, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang") -> DataFrame:
    """``doc_id, lang, perplexity, threshold, accepted`` for each row of ``docs``.

    ``labels(doc_id, quality, toxic)`` marks trusted texts with quality 1 and
    toxic 0.  The model learns from four fifths of them.  The others show how
    good texts score that it has not seen: a language's threshold is ``slack``
    times the perplexity that a share ``max_rejected`` of them exceeds.
    Languages without such texts take the threshold of all together.

    A text without any word has no perplexity and is rejected.  Without trusted
    texts everything else is accepted.  A NULL language is a language.
    Repeated ids in ``labels`` count once, NULL ones never; other columns are
    ignored.  Words and pairs are compared by 64-bit identifiers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(lang_column).cast("string").alias("lang"),
                       F.col(text_column).cast("string").alias("text"))
    trusted = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"),
                                            F.max("toxic").alias("toxic"))
               .where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id"))
    trusted = materialize(trusted)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    learned = sent_if_few(trusted.where(~held_out))
    model = fit(rows.join(learned, "doc_id", "left_semi"), -(-n_bytes // _SHARD_BYTES))
    # Texts can be long: hand the workers few at a time.
    with session_conf(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        scored = materialize(perplexities(rows, model))
    known = scored.join(trusted.where(held_out), "doc_id", "left_semi")
    at = F.percentile_approx("perplexity", 1 - max_rejected, 10_000)
    limits = known.groupBy(F.col("lang").alias("_lang")).agg((slack * at).alias("own"))
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "all", known.agg(slack * at).scalar())
    threshold = F.coalesce("own", "all", F.lit(float("inf")))
    return joined.select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                         F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("accepted"))
