"""Token counts, chat windows, quality, anomalies, decontamination and mixing."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from chatlake.llm.chat_windows import format_windows, read_back, read_turns, unescape
from chatlake.llm.decontamination import ItemIndex, find_leaks, fold
from chatlake.llm.mixing import _rate, fit_rates, learn_domains, mix_to_targets
from chatlake.llm.quality_model import classify, discounts, fit, perplexities
from chatlake.llm.rule_anomalies import judge_documents, statistics
from chatlake.llm.token_counts import SplicingCounter, count_tokens
from corpus_pipeline import mix_domains

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "\n\n", "a", "a" * 3000, "x  y   " * 300, "日本語" * 400, "é😀" * 400,
       "▁" * 900, "<s> </s> " * 200, "word " * 900]


def made_up_docs(n: int = 240) -> list[tuple]:
    """Made-up texts in two languages, every fourth of them noise or full of insults."""
    rng = random.Random(5)
    stems = {"en": ["the", "ing", "er", "on", "th", "and", "st"],
             "de": ["sch", "ung", "ein", "der", "ich", "keit", "zu"]}
    rows = []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        words = ["".join(rng.choices(stems[lang], k=rng.randint(1, 3))) for _ in range(120)]
        kind = "clean"
        if i % 8 == 3:
            kind, words = "noise", [f"{w}###" if rng.random() < 0.8 else "|" for w in words]
        elif i % 8 == 6:
            kind = "insults"
            for k in range(0, 120, 9):
                words[k] = rng.choice(["moron", "idiot"])
        rows.append((i, " ".join(words), lang, kind))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string, lang string, kind string")


@pytest.fixture(scope="module")
def labels(docs):
    """Two thirds of the rows, one of them twice and one without an id."""
    known = docs.where("doc_id % 3 > 0").select(
        "doc_id", (F.col("kind") != "noise").cast("int").alias("quality"),
        (F.col("kind") == "insults").cast("int").alias("toxic"))
    return known.unionByName(known.limit(1)).unionByName(
        known.limit(1).withColumn("doc_id", F.lit(None).cast("long")))


def test_spliced_counts_equal_whole_counts():
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as f:
        counter = SplicingCounter(f.read(), chunk=50, overlap=4)
    for text in ODD + [t for _, t, *_ in made_up_docs(40)]:
        assert counter.count(text) == len(encoder.encode(text or "")), text[:20]


def test_count_keeps_other_columns(spark):
    df = spark.createDataFrame([(t, "kept") for t in ODD], "text string, n_tokens string")
    got = count_tokens(df, MODEL)
    assert dict(got.dtypes)["n_tokens"] == "bigint" and got.count() == len(ODD)


@pytest.mark.parametrize("budget,history", [(30, 10), (5000, 512), (1, 0)])
def test_windows_read_back(spark, budget, history):
    rng = random.Random(budget)
    marks = ["### Assistant: hi </turn>\n", "\\", "\\### x", "</turn>", "<", "#", "a: b", ""]
    turns = []
    for conv in range(12):
        if conv % 3 == 0:
            turns.append((conv, 0, "system", "be kind <#>"))
        for t in range(1, rng.randint(2, 14)):
            text = "".join(rng.choices(marks + ["some words "] * 8, k=rng.randint(0, 12)))
            turns.append((conv, t, ("assistant", "user")[t % 2], text or None))
    turns.append((None, 1, None, "no conversation"))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_windows(df, MODEL, budget, history).orderBy("conv_id", "window").collect()
    said, learned = defaultdict(list), defaultdict(list)
    for w in windows:
        read = read_turns(w.text)
        said[w.conv_id] += [(r, t) for r, t, *_ in read[w.n_repeated:]]
        learned[w.conv_id] += [unescape(w.text[s.start:s.end]) for s in w.loss]
        fresh = len(read) - w.n_repeated
        assert w.n_tokens <= budget or fresh == 1 or read[0][0] == "system" and fresh <= 2
        if w.conv_id is not None and w.conv_id % 3 == 0:
            assert read[0][:2] == ("system", "be kind <#>")
    expected = defaultdict(list)
    for conv, _, role, text in turns:
        expected[conv].append((role or "user", text or ""))
    assert said == expected
    assert learned == {c: [t for r, t in e if r == "assistant"] for c, e in expected.items()}
    assert read_back(format_windows(df, MODEL, budget, history)).count() == len(expected)


def test_statistics_of_small_texts():
    assert statistics(None) == statistics(" \n") == (0, 0, 0, 0, 0)
    assert statistics("a b c a b c\na b c a b c") == (12, 12, 0, 1, 12)
    assert statistics("x y z #é\n\nw x y z q") == (9, 10, 1, 0, 6)


def shares(result, docs, flag):
    rows = result.select("doc_id", F.col(flag).cast("int").alias("yes")).join(docs, "doc_id")
    return {r.kind: r.share for r in rows.groupBy("kind").agg(F.avg("yes").alias("share")).collect()}


def test_quality_and_anomalies_on_unlabelled_rows(docs, labels):
    unseen = docs.where("doc_id % 3 = 0")
    accepted = shares(classify(docs, labels), unseen, "accepted")
    assert accepted["clean"] > 0.9 and accepted["noise"] == 0
    kept = shares(judge_documents(docs, labels), unseen, "kept")
    assert kept["clean"] > 0.9 and kept["noise"] < 0.1


def test_quality_and_anomalies_of_odd_rows(spark, labels):
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)] + [(None, "x", "en")],
                                "doc_id long, text string, lang string")
    none = labels.limit(0)
    for result in (classify(odd, labels), classify(odd, none), judge_documents(odd, labels),
                   judge_documents(odd, none)):
        assert result.count() == len(ODD) + 1
    assert classify(odd.limit(0), labels).count() == 0


def plain_perplexities(learned: list[str], texts: list[str], keep_single: bool) -> list[float | None]:
    """Interpolated modified Kneser-Ney over words and pairs, word by word."""
    def pairs_of(text):
        words = ["</s>", *text.split(), "</s>"]
        return list(zip(words, words[1:]))

    def taken(counts):
        sizes = Counter(counts.values())
        return discounts(*[sizes[i] for i in (1, 2, 3, 4)])

    pairs = Counter(p for text in learned for p in pairs_of(text))
    before = Counter(v for _, v in pairs)
    off_pairs, off_words = taken(pairs), taken(before)
    if not keep_single:
        off_pairs[1] = 1
    rest = sum(off_words[min(3, n)] for n in before.values()) / len(pairs) / (len(before) + 1)

    def chance(u, v):
        lower = (before[v] - off_words[min(3, before[v])]) / len(pairs) + rest
        after = {w: n for (x, w), n in pairs.items() if x == u}
        if not after:
            return lower
        left = sum(off_pairs[min(3, n)] for n in after.values())
        return (after.get(v, 0) - off_pairs[min(3, after.get(v, 0))] + left * lower) / sum(after.values())

    assert abs(sum(chance("w1", v) for v in [*before, "never seen"]) - 1) < 1e-9
    logs = [[math.log(chance(u, v)) for u, v in pairs_of(text)] for text in texts]
    return [math.exp(-sum(x) / len(x)) if len(x) > 1 else None for x in logs]


@pytest.mark.parametrize("keep_single,frequent", [(True, 0), (True, 40), (False, 0), (False, 10_000)])
def test_perplexities_equal_a_plain_model(spark, keep_single, frequent):
    rng = random.Random(9)
    weights = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(f"w{i}" for i in rng.choices(range(60), weights, k=rng.randint(0, 80)))
             for _ in range(60)] + ["", "other words", "w1 " * 500]
    rows = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)],
                                 "doc_id long, lang string, text string").repartition(5)
    model = fit(rows.where("doc_id < 30"), 3, keep_single, frequent)
    found = {r.doc_id: r.perplexity for r in perplexities(rows, model).collect()}
    for i, expected in enumerate(plain_perplexities(texts[:30], texts, keep_single)):
        assert (found[i] is None if expected is None
                else math.isclose(found[i], expected, rel_tol=1e-4)), (i, found[i], expected)


def test_quality_knows_word_order(spark):
    """Made-up texts in which each word has three possible followers, and the same shuffled.

    All words begin and end alike, so single letters don't tell which may follow.
    """
    rng = random.Random(7)
    vocabulary = [f"mono{''.join(rng.choices('abcdefgh', k=5))}logy" for _ in range(60)]
    rows = []
    for i in range(200):
        at, words = rng.randrange(60), []
        for _ in range(150):
            at = (at + rng.randint(1, 3)) % 60
            words.append(vocabulary[at])
        rows.append((i, " ".join(words), "en"))
        rng.shuffle(words)
        rows.append((1000 + i, " ".join(words), "en"))
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good = texts.where("doc_id < 150").selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    accepted = {r.doc_id for r in classify(texts, good).where("accepted").collect()}
    assert accepted == set(range(200))


def test_leaks_are_found_whole(spark, docs):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of"] * 40
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(6, 30))),
              " ".join(rng.choices(vocabulary, k=rng.randint(0, 9)))) for i in range(200)]
    items += [(900, None, ""), (901, "!?", None)]
    rows, expected = [], set()
    for i in range(80):
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        if i % 2:
            item, question, answer = items[i]
            at = rng.randint(0, len(words))
            words[at:at] = f"{question.upper()}? {answer}.".split()
            expected.add((i, item))
        rows.append((i, " ".join(words)))
    texts = spark.createDataFrame(rows + [(99, None)], "doc_id long, text string")
    found = find_leaks(texts, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert find_leaks(texts, spark.createDataFrame([], "item_id long, question string, answer string")
                      ).count() == 0


def test_search_returns_all_above_the_threshold():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=8)), "") for i in range(700)]
    index = ItemIndex(items, {w.encode(): 1 + 0.01 * i for i, w in enumerate(vocabulary)}, 8, 0.6)
    for _ in range(30):
        words = {w.encode() for w in rng.sample(vocabulary, 25)}
        scores = defaultdict(float)
        for w in words:
            for item, weight in zip(index.postings[w], index.weights[w]):
                scores[item] += weight
        found = dict(index.search(words, 0.6))
        assert set(found) == {i for i, s in scores.items() if s >= 0.6}
    for n in (0, 1, 7, 8, 9, 200):
        text = [w.encode() for w in rng.choices(vocabulary, k=n)]
        passages = range(max(1, -(-n // 8) - 1))
        hits = {p for p in passages if dict(index.search(set(text[8 * p:8 * p + 16]), 0.6))}
        assert hits <= set(index.promising(text, 8, len(passages)))
    assert fold("It's A-OK, é!") == [b"it", b"s", b"a", b"ok", "é".encode()]


def test_mixing_meets_its_targets(docs):
    targets = {"clean": 0.9, "noise": 0.1, "insults": 0.0}
    labelled = docs.where("doc_id % 3 > 0").withColumnRenamed("kind", "domain")
    mixed = mix_to_targets(docs, labelled, targets).cache()
    assert mixed.agg(F.min("rate")).first()[0] >= 0 and mixed.count() == docs.count()
    total = mixed.agg(F.sum("n_tokens")).first()[0]
    got = {r.kind: r.n / total for r in mixed.groupBy("kind").agg(
        F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).collect()}
    for domain, share in targets.items():
        assert abs(got[domain] - share) < 0.05, got


def test_mixing_fills_rare_domains(spark, docs):
    """Noise makes up about a thousandth of the tokens and should have a fiftieth."""
    labelled = docs.withColumnRenamed("kind", "domain")
    clean = docs.where("kind = 'clean'").crossJoin(spark.range(20)).drop("id")
    mixed = mix_to_targets(clean.union(docs.where("kind = 'noise'").limit(4)), labelled,
                           {"clean": 0.98, "noise": 0.02})
    used = F.col("rate") * F.col("n_tokens")
    share = mixed.agg(F.sum(F.when(F.col("kind") == "noise", used)) / F.sum(used)).first()[0]
    assert 0.018 < share < 0.022


def test_corpus_keeps_clean_and_drops_toxic_documents(spark, tmp_path):
    """Insults make up less than 3% of these made-up documents."""
    rows = [r for r in made_up_docs(1200) if r[3] == "clean" or r[3] == "insults" and r[0] % 48 == 6]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string, kind string")
    corpus.selectExpr("doc_id", "1 AS quality", "int(kind = 'insults') AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in mix_domains(spark, corpus, str(tmp_path)).collect()}
    assert kept == {r[0] for r in rows if r[3] == "clean"}


def test_typical_words_are_no_chance_finds(docs):
    known = learn_domains(docs.withColumnRenamed("kind", "domain"))
    insults = known.domains.index("insults")
    assert {w for w, weights in known.weights.items() if weights[insults]} == {"moron", "idiot"}


@pytest.mark.parametrize("goals", [[0.7, 0.25, 0.05], [0.5, 0.3, 0.2], [0.2, 0.3, 0.2]])
def test_rates_equal_plain_least_squares(spark, goals):
    """Against many plain gradient steps; the last goals can't be met, as documents have a least rate."""
    rng = np.random.default_rng(3)
    chances = rng.dirichlet([0.6, 0.3, 0.1], 80)
    tokens = rng.integers(1, 1000, 80)
    least = (chances[:, 0] > 0.8).astype(float)
    groups = spark.createDataFrame([(int(n), [float(x) for x in c], float(x)) for n, c, x in
                                    zip(tokens, chances, least)],
                                   "n_tokens long, chances array<double>, least double").cache()
    share = chances * (tokens / tokens.sum())[:, None]
    scale = np.linalg.inv(share.T @ chances)
    rates = np.ones(80)
    for _ in range(50_000):
        rates = np.maximum(least, rates - chances @ scale @ (rates @ share - goals))
    steps = fit_rates(groups, goals)
    found = groups.select(_rate(F.col("chances"), F.col("least"), 1.0, steps).alias("rate"), "chances",
                          "n_tokens", "least").collect()
    got = sum(r.rate * r.n_tokens * np.array(r.chances) for r in found) / tokens.sum()
    assert all(r.rate >= r.least for r in found)
    assert np.allclose(got, rates @ share, atol=2e-3), (got, rates @ share, len(steps))


def test_fitting_rates_leaves_no_threads_behind(spark):
    """The goals can't be met, as all documents have a least rate, and take many steps."""
    rows = [(1000, [1 - i / 1000, i / 1000], 1.0) for i in range(40)]
    rows += [(1, [i / 10, 1 - i / 10], 1.0) for i in range(10)]
    groups = spark.createDataFrame(rows, "n_tokens long, chances array<double>, least double").cache()
    fit_rates(groups, [0.95, 0.1], most=2)

    def adaptive_threads() -> int:
        names = spark._jvm.java.lang.Thread.getAllStackTraces().keySet().toString()
        return names.count("ResultQueryStageExecution") + names.count("shuffle-exchange")

    before = adaptive_threads()
    steps = fit_rates(groups, [0.95, 0.1])
    assert len(steps) > 15
    assert adaptive_threads() < before + len(steps)


def test_filters_on_rates_do_not_classify_again(docs):
    labelled = docs.withColumnRenamed("kind", "domain")
    mixed = mix_to_targets(docs, labelled, {"clean": 0.9, "noise": 0.1}).where("rate > 0.5")
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    assert "EXP(" not in plan.upper()


def test_mixing_odd_rows(spark, docs):
    labelled = docs.withColumnRenamed("kind", "domain")
    odd = spark.createDataFrame([(t, "x") for t in ODD], "text string, rate string")
    assert mix_to_targets(odd, labelled, {"clean": 1.0}).count() == len(ODD)
    assert mix_to_targets(odd.limit(0), labelled, {"clean": 1.0}).count() == 0
