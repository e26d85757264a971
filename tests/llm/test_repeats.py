"""Repeated passages, strings and lines, and near-duplicates, against brute force."""

import random
import re
from collections import defaultdict

import pytest
import xxhash

from chatlake.llm.components import smallest_reachable
from chatlake.llm.line_dedup import drop_common_lines
from chatlake.llm.simhash import near_duplicates
from chatlake.llm.substring_dedup import remove_repeated_passages
from chatlake.llm.suffix_dedup import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Texts made up for the test: random words with shared passages, copies and odd cases."""
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda k: " ".join(rng.choices(pool, k=k))  # noise
    shared = [words(45) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "ab " * 300, "x" * 700, "\n\n"]
    while len(texts) < n:
        parts = [words(rng.randint(0, 60)) for _ in range(3)]
        if rng.random() < 0.5:
            parts.insert(1, rng.choice(shared))
        texts.append(rng.choice(["\n", "  ", " \x0b"]).join(parts))
    texts += [texts[10], texts[10], texts[11].upper(), texts[12] + " end"]
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows],
                                 "doc_id long, text string, n_lines long, block string, node long"
                                 ).repartition(5)


def test_passages_match_brute_force(docs, rows):
    window, seen, expected = 20, set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            if key in seen:
                gone.update(range(k, k + window))
            seen.add(key)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words),
                       len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed)
           for r in remove_repeated_passages(docs, window).collect()}
    assert got == expected


def test_strings_match_brute_force(docs, rows):
    length, places, expected = 100, defaultdict(int), {}
    texts = {i: (t or "").encode() for i, t in rows}
    for text in texts.values():
        for k in range(len(text) - length + 1):
            places[text[k:k + length]] += 1
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if places[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        expected[i] = (len(text), bytes(c for c, g in zip(text, gone) if not g),
                       [m.span() for m in re.finditer(b"\1+", gone)])
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed])
           for r in remove_repeated_strings(docs, length).collect()}
    assert got == expected


def test_lines_match_brute_force(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    found = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    out = drop_common_lines(docs, min_chars=1, min_docs=2)
    assert set(out.columns) == {*docs.columns, "n_dropped"}
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(found[key(x)]) < 2 or i == max(found[key(x)])]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_near_duplicates_match_brute_force(docs, rows):
    def fingerprint(text):
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_components_follow_long_chains(spark):
    rng = random.Random(1)
    chain = list(range(40))
    links = [(a, a + 1) if rng.random() < 0.5 else (a + 1, a) for a in chain[:-1]]
    links += [(100, 101), (101, 101), (7, None)]
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(a, 0) for a in chain[1:]} | {(101, 100)}


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings,
                                      drop_common_lines, near_duplicates])
def test_empty_tables_and_missing_ids(spark, operator):
    schema = "doc_id long, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    text = "the same made-up words " * 40
    same = [(None, text), (None, None), (5, text), (5, text), (None, text)]
    assert operator(spark.createDataFrame(same, schema)).count() == len(same)
