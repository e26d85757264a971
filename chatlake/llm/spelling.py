"""Group spelling variants of words: pairs that differ in one letter, and their usual form.

One edit spoils at most one of two pairs of letters that don't overlap.  Each word
picks two such pivots among its rarest pairs and is looked up by the one that
survives: by the first with all that stands before it, or by the last with all that
follows.  Only words that have the pivot among their own rarest pairs are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.workspace import materialize

LETTERS = "a-zÀ-ÿ"
_GAP = re.compile(f"[^{LETTERS}]")
_PIECE = 1 << 22


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of some million characters that end where a word does."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _PIECE)
        to = gap.start() if gap else len(text)
        yield text[at:to]
        at = to


def count_words(docs: DataFrame, shortest: int = 6, text_column: str = "text") -> DataFrame:
    """``word, n`` of all runs of at least ``shortest`` letters, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  NULL texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                for piece in _pieces((text.as_py() or "").encode().lower().decode()):
                    found.update(run.findall(piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                names=["word", "n"])

    return (docs.select(F.col(text_column).cast("string").alias("text"))
            .mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def rare_pairs(word: str, counts: dict[str, int]) -> dict[str, tuple[int, int]]:
    """First and last place of the rarest letter pairs that cover three places at least."""
    places: dict[str, list[int]] = {}
    for at in range(len(word) - 1):
        places.setdefault(word[at:at + 2], []).append(at)
    chosen: dict[str, tuple[int, int]] = {}
    covered = 0
    for pair in sorted(places, key=lambda p: (counts[p], p)):
        if covered >= 3:
            break
        chosen[pair] = places[pair][0], places[pair][-1]
        covered += len(places[pair])
    return chosen


def choose_pivots(pairs: dict[str, tuple[int, int]], counts: dict[str, int]) -> tuple[int, int]:
    """Places of the two rarest pairs that don't overlap: a first one, and a last one after it.

    Goes through the places from left to right and keeps the rarest pair that
    ends before each.
    """
    firsts = sorted((first, counts[p]) for p, (first, _) in pairs.items())
    lasts = sorted((last, counts[p]) for p, (_, last) in pairs.items())
    best = before = None
    k = 0
    for last, cost in lasts:
        while k < len(firsts) and firsts[k][0] + 2 <= last:
            if before is None or firsts[k][1] < before[0]:
                before = firsts[k][1], firsts[k][0]
            k += 1
        if before is not None and (best is None or before[0] + cost < best[0]):
            best = before[0] + cost, before[1], last
    return best[1], best[2]


def _keys(words: DataFrame, counts: dict[str, int], pivots: bool) -> DataFrame:
    """``key, word, odd`` under which words are looked up (by pivots) or found (by rare pairs).

    A key stands for the start of a word up to a pair of letters, or for its end from one on.
    ``odd`` has a bit for each letter that occurs an odd number of times; one edit changes
    two bits at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, odds = [], [], []
            for word in batch.column(0).to_pylist():
                odd = 0
                for letter in word:
                    odd ^= 1 << (ord(letter) % 63)
                pairs = rare_pairs(word, counts)
                if pivots:
                    first, last = choose_pivots(pairs, counts)
                    heads, tails = [first], [last]
                else:
                    heads, tails = zip(*pairs.values())
                for seed, parts in ((1, [word[:at + 2] for at in heads]),
                                    (2, [word[at:] for at in tails])):
                    for part in parts:
                        keys.append(xxhash.xxh3_64_intdigest(part, seed) - (1 << 63))
                        owners.append(word)
                        odds.append(odd)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(owners, pa.string()),
                 pa.array(odds, pa.int64())], names=["key", "word", "odd"])

    return words.select("word").mapInArrow(run, "key long, word string, odd long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: all ordered pairs that differ by one inserted, deleted or replaced letter.

    ``words.word`` holds distinct words of four letters or more, made of the letters
    that ``count_words`` finds.
    """
    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w[i:i + 2] for w in batch.column(0).to_pylist()
                            for i in range(len(w) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                names=["pair", "n"])

    # At most 90 x 90 pairs of letters exist, however many words there are.
    counts = {r.pair: r.n for r in words.select("word").mapInArrow(pairs_of, "pair string, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    size = F.length("word")
    asking = _keys(words, counts, pivots=True).withColumn(
        "size", F.explode(F.array(size - 1, size, size + 1)))
    known = _keys(words, counts, pivots=False).select("key", F.col("word").alias("other"),
                                                      F.col("odd").alias("other_odd"),
                                                      F.length("word").alias("size"))
    # Of two near words, the one whose rarest pairs are rarer finds the other.  Comparing
    # letters by their bits first spares most pairs the comparison one by one.
    found = (asking.join(known, ["key", "size"])
             .where((F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd"))) <= 2)
                    & (F.col("word") != F.col("other"))
                    & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "other"))
    return found.union(found.select("other", "word")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each word of ``forms(word, form)``: the last form along the way.

    Every step doubles how far each word sees, so a few are enough.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull()
            .alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, shortest: int = 6, least_count: int = 5,
                    dominance: int = 5, text_column: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that occurs often enough.

    ``n`` counts a word's places in all texts, ``n_near`` the words one letter away.
    A word's ``form`` is the most frequent of those (ties: the smallest), if it is at
    least ``dominance`` times as frequent as the word; ``root`` is the last form of
    forms, or the word itself.  Without words the result is empty.
    """
    if shortest < 4:
        raise ValueError("two pairs of letters that don't overlap need words of four letters")
    words = materialize(count_words(docs, shortest, text_column).where(F.col("n") >= least_count))
    counted = near_words(words).join(words.select(F.col("word").alias("other"), "n"), "other")
    best = (counted.groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"),
                 F.min(F.struct((-F.col("n")).alias("rank"), "other")).alias("best"))
            .select("word", "n_near", F.col("best.other").alias("form"),
                    (-F.col("best.rank")).alias("form_n")))
    usual = F.col("form_n") >= dominance * F.col("n")
    judged = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
