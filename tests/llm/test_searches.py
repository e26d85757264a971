"""Hard negatives, spelling groups and licence scans, against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import hard_negatives
from chatlake.llm.hard_negatives import mine_hard_negatives
from chatlake.llm.license_scan import NOTICES, scan_licenses
from chatlake.llm.spelling import group_spellings
from chatlake.sources.workspace import materialize


# ---------------------------------------------------------- hard negatives --

def made_up_vectors(n: int, dims: int, scale: float = 1.0) -> list[tuple]:
    """Made-up vectors around three centres, with copies, ties and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, dims))
    rows = []
    for i in range(n):
        vector = (centres[i % 3] + rng.normal(size=dims)) * scale / 4
        rows.append((i, int(rng.integers(4)), [float(x) for x in vector]))
    rows[20] = (20, 1, rows[10][2])
    rows[21] = (21, 2, rows[10][2])
    rows += [(n, None, rows[0][2]), (n + 1, 1, None), (None, 1, rows[0][2]), rows[5], rows[5],
             (n + 2, 1, [None] + rows[0][2][1:]), (n + 3, 1, [float("nan")] + rows[0][2][1:]),
             (n + 4, 2, [float("inf")] + rows[0][2][1:]), (n + 10, 1, rows[0][2][:3]),
             (n + 11, 2, rows[0][2][:3]), (n + 12, 1, rows[0][2][:3]), (n + 20, 3, [])]
    return rows


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    valid = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows
             if None not in (i, label, vector) and None not in vector and np.isfinite(vector).all()}
    out = set()
    for a, (label, vector) in valid.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind)
                        for i, (kind, other) in valid.items()
                        if i != a and len(other) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
            out |= {(a, positive, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(inside[:5])}
    return out


@pytest.mark.parametrize("scale", [1.0, 3000.0, 150000.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    """At scales whose scores need numbers of single, double and 64-bit whole precision."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 9)
    rows = made_up_vectors(300, 20, scale)
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, "
                                    "embedding array<double>, part string, id int")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 50
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_negatives(rows, 10)


def test_vectors_are_compared_without_copies(spark, monkeypatch):
    """Copies of all blocks for each group of anchors would grow with the square of the table."""
    plans = []

    def stored(df):
        if "goal" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString()
                         + df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(hard_negatives, "materialize", stored)
    vectors = spark.createDataFrame(made_up_vectors(300, 20)[:300],
                                    "vec_id long, label int, embedding array<double>")
    mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert len(plans) == 2
    assert all("CartesianProduct" in p and "explode" not in p for p in plans)


def test_no_vectors_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


# --------------------------------------------------------- spelling groups --

def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    """Made-up words of few letters, many of them one edit apart, with chains of ever rarer forms."""
    rng = random.Random(8)
    stems = ["".join(rng.choices("abñé", k=rng.randint(6, 9))) for _ in range(40)]
    texts = []
    for stem in stems + ["aaaaaaa", "ababababab", "a" * 3000]:
        times = 150
        while times >= 2:
            texts += [rng.choice([stem, stem.upper().replace("É", "é").replace("Ñ", "ñ")])] * times
            at = rng.randrange(len(stem))
            stem = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + "a" + stem[at:],
                               stem[:at] + "b" + stem[at + 1:]])
            times = rng.choice([times, times // 5, times // 7])
            if rng.random() < 0.3:
                break
    rng.shuffle(texts)
    return texts


def test_spelling_groups_match_brute_force(spark):
    rng, words = random.Random(1), made_up_words()
    texts = [None, "", "É É 12", "ab cd"]
    for at in range(0, len(words), 50):
        texts.append("".join(w + rng.choice([" ", "\n", "7", "-", " б "]) for w in words[at:at + 50]))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near, form = defaultdict(list), {}
    for a in counts:
        near[a] = [b for b in counts if one_edit_apart(a, b)]
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 5 * counts[a] else None

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = {tuple(r) for r in group_spellings(docs.repartition(6)).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    assert any(form[form[w]] for w in counts if form[w]), "the words hold no chain of forms"
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w]))
                     for w, n in counts.items()}


def test_no_words_no_groups(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert group_spellings(docs).count() == 0


# ----------------------------------------------------------- licence scans --

def test_phrases_match_brute_force(spark):
    """Texts made up of the phrases' own words, in any order."""
    rng = random.Random(6)
    pool = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "a1"]
    texts = [None, "", "license", "mit", "...", "mit\x00license mit-license", "İ mit license"]
    texts += ["".join(rng.choice(pool) + rng.choice([" ", "  ", "\n", "/"]) for _ in range(k))
              for k in range(80)]
    texts += texts[40:42] * 3
    docs = spark.createDataFrame([(i % 70, t, 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int").repartition(4)
    expected = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for label, phrase in (("mit", ["mit", "license"]),
                                               ("apache", ["apache", "license"]),
                                               ("gpl", ["general", "public", "license"]))
              for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
        places = [k for k, _ in at]
        expected[(i % 70, len(words), len(at), min(places, default=None), max(places, default=None),
                  ",".join(sorted({label for _, label in at})))] += 1
    found = Counter(tuple(r) for r in scan_licenses(docs).select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels").collect())
    assert found == expected


def test_notices_are_found_despite_small_changes(spark):
    long = next(text for label, text in NOTICES if label == "bsd").split()
    changed = long[:4] + ["new", "words"] + long[4:12] + long[13:]
    noise = "the of under in " * 30
    rows = [(1, noise + " ".join(long), "bsd"), (2, noise + " ".join(changed) + noise, "bsd"),
            (3, " ".join(long[:10]), ""), (4, " ".join(reversed(long)), ""), (5, noise, ""),
            (6, "Licensed under CC BY-NC 4.0. " * 50, "cc-by-nc"),
            (7, "licensed under cc by-sa 4.0", "cc-by-sa"), (8, "licensed under CC BY 4.0", "cc-by")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, expected string"))
    got = {r.doc_id: (r.labels, r.score) for r in found.collect()}
    assert {i: labels for i, (labels, _) in got.items()} == {i: label for i, _, label in rows}
    assert got[1][1] == got[6][1] == 1 and 0.9 <= got[2][1] < 1 and got[5][1] == 0
