"""Find anomalous documents with an isolation forest over rule statistics.

Random splits isolate unusual rows after few steps.  The trees are grown on
small samples of trusted rows, as the method prescribes, with splits anywhere in
the range of all labelled rows.  Statistics and scores cover all documents, and
all labelled rows calibrate the threshold.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.workspace import materialize

_SYMBOLS = re.compile(r"[#*$%&|<>]")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TREES = 128
SAMPLE = 256  # rows that each tree is grown on
_DEPTH = 8  # log2 of the sample


def statistics(text: str | None) -> tuple[int, ...]:
    """The rule statistics of one text, in the order of ``STATISTICS``; zeros without a word.

    Words are runs of characters other than ASCII white space.  Symbols are
    ``# * $ % & | < >``.  Repeated lines hold a word and equal an earlier line.
    Repeated words lie in a three-word window found twice or more.
    """
    text = text or ""
    words = text.encode().split()
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    repeated = 0
    if len(counts) < len(triples):
        last = 0  # end of the words counted so far
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += i + 3 - max(i, last)
                last = i + 3
    lines = [line for line in text.split("\n") if line and line.strip(" \t\x0b\f\r")]
    return (len(words), len(b"".join(words).decode()), len(_SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), repeated)


def _features() -> list:
    """Rates that don't depend on a text's length."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return [F.col("n_symbols") / chars, F.col("n_dup_lines") / words,
            F.col("n_repeat_words") / words, F.least(chars / words, F.lit(50))]


def _grow(rows: np.ndarray, box: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """One tree as arrays over a full binary tree: feature, split value, size of the node.

    Splits fall anywhere in a node's share of ``box``, so what lies far from all
    ``rows`` ends in an empty node soon.
    """
    size = 2 ** (_DEPTH + 1)
    feature, value, count = np.full(size, -1), np.zeros(size), np.zeros(size)
    nodes = {1: (rows, box)}
    for node in range(1, size):
        mine, (low, high) = nodes.pop(node, (rows[:0], box))
        count[node] = len(mine)
        if node >= size // 2 or len(mine) < 2 or (low == high).all():
            continue
        at = feature[node] = rng.choice(np.flatnonzero(low < high))
        value[node] = cut = rng.uniform(low[at], high[at])
        left = mine[:, at] < cut
        below, above = np.array([low, high]), np.array([low, high])
        below[1, at] = above[0, at] = cut
        nodes[2 * node], nodes[2 * node + 1] = (mine[left], below), (mine[~left], above)
    return [feature, value, count]


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Average path length of an unsuccessful search in a tree of ``n`` rows."""
    n = np.maximum(n, 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0)


class IsolationForest:
    """Anomaly scores in (0, 1): the shorter the average path, the higher."""

    def __init__(self, rows: np.ndarray, box: np.ndarray, trees: int = TREES,
                 sample: int = SAMPLE, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.trees = [_grow(rows[rng.choice(len(rows), self.sample, replace=False)], box, rng)
                      for _ in range(trees)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, value, count in self.trees:
            node, depth = np.ones(len(rows), int), np.zeros(len(rows))
            for _ in range(_DEPTH):
                at = feature[node]
                inner = at >= 0
                right = rows[np.arange(len(rows)), at] >= value[node]
                node = np.where(inner, 2 * node + right, node)
                depth += inner
            total += depth + _expected_path(count[node])
        usual = max(float(_expected_path(np.array(self.sample))), 1e-9)
        return 2 ** (-total / len(self.trees) / usual)


def _threshold(scores: DataFrame, caution: float) -> float:
    """The score above which documents go, from ``score, trusted`` of all labelled rows.

    Rejecting a share of the trusted rows costs ``caution`` times as much as
    keeping the same share of the others.  Scores are counted by thousandths.
    """
    steps = (scores.groupBy(F.ceil(F.col("score") * 1000).alias("step"))
             .agg(F.count_if("trusted").alias("good"), F.count_if(~F.col("trusted")).alias("bad"))
             .orderBy("step").toPandas())
    good, bad = (steps[c].to_numpy() / max(1, steps[c].sum()) for c in ("good", "bad"))
    cost = caution * (1 - np.cumsum(good)) + np.cumsum(bad)
    return float(steps["step"].iloc[len(cost) - 1 - int(np.argmin(cost[::-1]))]) / 1000


def judge_documents(docs: DataFrame, labels: DataFrame, caution: float = 10.0,
                    fit_rows: int = 20_000, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Rule statistics, an anomaly score and a verdict for each row of ``docs``.

    ``labels(doc_id, quality)`` marks trusted rows with 1.  The forest is grown
    on at most ``fit_rows`` of them; all labelled rows set the threshold, where
    losing trusted rows weighs ``caution`` times as much as keeping others.

    Returns ``doc_id``, the ``STATISTICS``, ``base_failed`` (under 50 words, or
    over half of them in repeated three-word windows), ``score`` and ``kept``:
    neither failed nor anomalous.  A NULL or empty text fails.  Without trusted
    rows there is no score, and ``base_failed`` alone decides.  An id labelled
    more than once counts with its lowest quality, a NULL one never.  Other
    columns are ignored.
    """
    fields = ", ".join(f"{c} long" for c in STATISTICS)

    @F.pandas_udf(fields)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype="int64")

    rows = materialize(
        docs.select(F.col(id_column).cast("long").alias("doc_id"),
                    measure(F.col(text_column).cast("string")).alias("s")).select("doc_id", "s.*"))
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "_features": F.array(*_features())})
    quality = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("trusted"))
    labelled = materialize(rows.where("NOT base_failed").join(quality, "doc_id")
                           .where("trusted IS NOT NULL").select("doc_id", "_features", "trusted"))
    sample = (labelled.where("trusted").orderBy(F.xxhash64("doc_id", "_features")).limit(fit_rows)
              .select("_features").toPandas())
    if sample.empty:
        scored = rows.withColumns({"score": F.lit(None).cast("double"),
                                   "kept": ~F.col("base_failed")})
        return scored.drop("_features")
    n = len(sample["_features"].iloc[0])
    box = np.array(labelled.agg(*[f(F.col("_features")[i]) for f in (F.min, F.max)
                                  for i in range(n)]).first()).reshape(2, n)
    forest = IsolationForest(np.stack(sample["_features"]), box)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.stack(features)) if len(features) else [], dtype="float64")

    limit = _threshold(labelled.select(score("_features").alias("score"), "trusted"), caution)
    return (rows.withColumn("score", score("_features"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") <= limit))
            .drop("_features"))
