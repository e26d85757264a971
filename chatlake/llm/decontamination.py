"""Find benchmark items inside training documents with a BM25 index of the items.

Every document is read as overlapping passages, and each passage is a query
against an inverted index of the items.  Block-max WAND skips items whose words
can't add up to the threshold; what it retrieves is checked word for word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 20_000
_BLOCK = 64  # postings under one bound
_K1, _B = 1.2, 0.75
_SHINGLE = 5
# ASCII punctuation reads as a blank, A-Z as lower case.
_FOLD = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


def fold(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").encode().lower().translate(_FOLD).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + _SHINGLE]) for i in range(max(1, len(words) - _SHINGLE + 1))}


class ItemIndex:
    """Inverted index of items with the bounds that block-max WAND needs.

    Scores are shares of what an item would score against itself, so one
    threshold suits short and long items.  ``threshold`` is the lowest that
    searches will use.
    """

    def __init__(self, items: list[tuple], idf: dict[bytes, float], usual_length: float,
                 threshold: float):
        self.ids = [i for i, *_ in items]
        self.parts = [[_shingles(words) for words in map(fold, parts) if words]
                      for _, *parts in items]
        words = [[w for part in map(fold, parts) for w in part] for _, *parts in items]
        self.longest = max(map(len, words), default=0)
        found: dict[bytes, list] = defaultdict(list)
        for item, own in enumerate(words):
            length = _K1 * (1 - _B + _B * len(own) / max(usual_length, 1))
            weights = {w: idf[w] * own.count(w) * (_K1 + 1) / (own.count(w) + length)
                       for w in set(own)}
            total = sum(weights.values())
            for w, weight in weights.items():
                found[w].append((item, weight / total))
        self.postings = {w: [i for i, _ in p] for w, p in found.items()}
        self.weights = {w: [x for _, x in p] for w, p in found.items()}
        self.block_most = {w: [max(x[i:i + _BLOCK]) for i in range(0, len(x), _BLOCK)]
                           for w, x in self.weights.items()}
        self.most = {w: max(b) for w, b in self.block_most.items()}
        self._choose_key_words(threshold)

    def _choose_key_words(self, threshold: float) -> None:
        """Store the rarest words of each item, which make up a given share of its score.

        The other words can't reach the threshold alone, so a passage must hold
        ``needed`` of an item's key words for the item to be found there.
        """
        own: list[list[tuple[int, bytes, float]]] = [[] for _ in self.ids]
        for w, postings in self.postings.items():
            for item, weight in zip(postings, self.weights[w]):
                own[item].append((len(postings), w, weight))
        keys: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.needed = np.zeros(len(own))
        for item, words in enumerate(own):
            share = 0.0
            for _, w, weight in sorted(words):
                if share >= 1 - threshold / 2:
                    break
                keys[w].append((item, weight))
                share += weight
            self.needed[item] = threshold - (1 - share) - 1e-9
        self.key_numbers = {w: i for i, w in enumerate(keys)}
        self.key_ends = np.cumsum([0, *map(len, keys.values())])
        self.key_items = np.array([i for k in keys.values() for i, _ in k], np.int64)
        self.key_weights = np.array([x for k in keys.values() for _, x in k], float)

    def promising(self, words: list[bytes], step: int, passages: int) -> list[int]:
        """Which passages of ``2 * step`` words, one every ``step``, hold enough key words."""
        numbers = np.fromiter(map(self.key_numbers.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(numbers >= 0)
        first = self.key_ends[numbers[at]]
        n = self.key_ends[numbers[at] + 1] - first
        posting = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        passage = np.repeat(at // step, n)
        # Each word lies in two passages, but for those at both ends of the text.
        passage = np.concatenate([passage, passage - 1])
        inside = (passage >= 0) & (passage < passages)
        pair = passage * len(self.ids) + np.tile(self.key_items[posting], 2)
        pairs, place = np.unique(pair[inside], return_inverse=True)
        # A repeated word counts each time here, so no passage is missed.
        held = np.bincount(place, np.tile(self.key_weights[posting], 2)[inside], len(pairs))
        enough = pairs[held >= self.needed[pairs % len(self.ids)]]
        return np.unique(enough // len(self.ids)).tolist()

    def search(self, words: set[bytes], threshold: float) -> Iterator[tuple[int, float]]:
        """All items that score at least ``threshold`` against the words of a passage."""
        lists = [[self.postings[w][0], w, 0] for w in words if w in self.most]
        while lists:
            lists.sort(key=lambda x: x[0])
            bound = 0.0
            for pivot, (item, w, _) in enumerate(lists):
                bound += self.most[w]
                if bound >= threshold:
                    break
            else:
                return
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            ready = lists[:pivot + 1]
            if lists[0][0] < item:
                self._advance(lists, ready, item)
                continue
            near = sum(self.block_most[w][at // _BLOCK] for _, w, at in ready)
            if near >= threshold:
                score = sum(self.weights[w][at] for _, w, at in ready)
                if score >= threshold:
                    yield item, score
                to = item + 1
            else:
                # No item can reach the threshold before one of these blocks ends.
                ends = [self.postings[w][min(len(self.postings[w]), (at // _BLOCK + 1) * _BLOCK) - 1]
                        for _, w, at in ready]
                to = min([min(ends) + 1, *(x[0] for x in lists[pivot + 1:pivot + 2])])
            self._advance(lists, ready, max(to, item + 1))

    def _advance(self, lists: list[list], some: list[list], item: int) -> None:
        for entry in some:
            postings = self.postings[entry[1]]
            entry[2] = bisect_left(postings, item, entry[2])
            if entry[2] < len(postings):
                entry[0] = postings[entry[2]]
            else:
                lists.remove(entry)

    def overlap(self, item: int, words: list[bytes]) -> float:
        """The least share of word shingles that the passage holds of any part of the item."""
        # A part shorter than a shingle is looked for as it is.
        have = {n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
                for n in {len(next(iter(part))) for part in self.parts[item]}}
        return min(len([s for s in part if s in have[len(s)]]) / len(part)
                   for part in self.parts[item])


def _leaks(index: ItemIndex, text: str | None, threshold: float, min_overlap: float) -> dict:
    """Items found in a text: score and overlap of the best passage."""
    words = fold(text)
    step = max(index.longest, 1)
    passages = max(1, -(-len(words) // step) - 1)
    found: dict[int, tuple[float, float]] = {}
    for number in index.promising(words, step, passages):
        passage = words[number * step:(number + 2) * step]
        for item, score in index.search(set(passage), threshold):
            overlap = index.overlap(item, passage)
            if overlap >= min_overlap:
                found[item] = max(found.get(item, (0.0, 0.0)), (overlap, score))
    return found


def split_item(text) -> tuple[F.Column, F.Column]:
    """Question and answer of an item given as one text: its last third of words is the answer."""
    words = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    cut = F.greatest(F.ceil(F.size(words) * 2 / 3), F.lit(1)).cast("int")
    return (F.array_join(F.slice(words, 1, cut), " "),
            F.array_join(F.slice(words, cut + 1, F.size(words)), " "))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6,
               min_overlap: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``doc_id, item_id, score, overlap`` for every item found in a document.

    ``items`` has ``item_id``, ``question`` and ``answer``.  An item is found if
    one passage scores at least ``threshold`` of the item's own BM25 score and
    holds at least ``min_overlap`` of the five-word shingles of its question and
    of its answer; a shorter part must be there as a whole, an empty one is left
    out, and items without any word are ignored.  Words are compared without
    case and ASCII punctuation.  Passages are twice as long as the longest item
    and start one such length apart, so each item lies within one.

    Items are indexed ``ITEMS_AT_ONCE`` at a time, and every document is searched
    with each of these indexes.  NULL and empty texts hold no item; rows sharing
    a document id give rows of their own.
    """
    spark = docs.sparkSession
    terms = F.udf(lambda q, a: [w.decode() for w in set(fold(q) + fold(a))], "array<string>")
    length = F.udf(lambda q, a: len(fold(q) + fold(a)), "long")
    items = items.select("item_id", "question", "answer",
                         length("question", "answer").alias("n")).where("n > 0")
    n, usual = items.agg(F.count("n"), F.avg("n")).first()
    known = (items.select(F.explode(terms("question", "answer")).alias("word")).groupBy("word")
             .agg(F.count("word").alias("df"))
             .select("word", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf")))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, overlap double"
    found = spark.createDataFrame([], schema)
    groups = -(-n // ITEMS_AT_ONCE)
    for group in range(groups):
        mine = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(groups)) == group)
        words = mine.select(F.explode(terms("question", "answer")).alias("word")).distinct()
        idf = {r["word"].encode(): r["idf"] for r in known.join(words, "word").collect()}
        rows = [(r["item_id"], r["question"], r["answer"]) for r in mine.collect()]
        # Plain values travel to workers that lack this module; each task builds its index.
        parts = spark.sparkContext.broadcast((rows, idf, usual))

        def search(batches: Iterator[pa.RecordBatch], parts=parts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*parts.value, threshold)
            for batch in batches:
                out = [(i.as_py(), index.ids[item], score, overlap)
                       for i, text in zip(*batch.columns)
                       for item, (overlap, score) in _leaks(index, text.as_py(), threshold,
                                                            min_overlap).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (
                        pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "item_id", "score", "overlap"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found
