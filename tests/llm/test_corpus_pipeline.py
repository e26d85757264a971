"""The corpus stages on odd rows: missing and repeated ids, clashing columns, empty tables."""

import os
import random
import subprocess
import sys

import pytest

import corpus_pipeline as pipeline
from chatlake.llm.token_counts import SplicingCounter
from chatlake.operators import joins
from chatlake.sources.catalog import session_conf

ROOT = os.path.dirname(os.path.abspath(pipeline.__file__))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_dropped string"


def made_up_text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["the", "ing", "er", "on", "st"], k=2)) for _ in range(words))


def row(doc_id, text):
    return (doc_id, text, "en", "x", len(text or ""), "own value")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, made_up_text(900, 40))], "item_id long, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_row_is_judged_by_its_own_text(spark, folder):
    good = [row(i, made_up_text(i)) for i in range(60)]
    noise = " ".join(f"{i}#|{i * 7}" for i in range(80))
    docs = spark.createDataFrame(good + [row(None, noise), row(70, noise), row(70, made_up_text(70)),
                                         row(None, made_up_text(71)), row(90, None)], SCHEMA)
    left = {tuple(r) for r in pipeline.keep_good_quality(spark, docs, folder).collect()}
    assert {row(70, made_up_text(70)), row(None, made_up_text(71))} <= left
    assert not {row(None, noise), row(70, noise), row(90, None)} & left

    leak = "a b c " + made_up_text(900, 40)
    docs = spark.createDataFrame([row(None, leak), row(3, leak), good[3], row(None, "fine")], SCHEMA)
    left = sorted(map(tuple, pipeline.drop_benchmark_leaks(spark, docs, folder).collect()), key=str)
    assert left == sorted([good[3], row(None, "fine")], key=str)


def test_one_row_of_each_group_stays(spark, folder):
    a, b = made_up_text(1), made_up_text(2)
    docs = spark.createDataFrame([row(1, a), row(1, a), row(None, a), row(2, a), row(1, b),
                                  row(None, b), row(None, b)], SCHEMA)
    left = [r.text for r in pipeline.keep_one_of_each_group(spark, docs, folder).collect()]
    assert sorted(left) == sorted([a, b])


@pytest.mark.parametrize("most", [2_000_000, 1])
def test_few_decisions_shuffle_no_text(spark, folder, monkeypatch, most):
    """However large Spark thinks the list of decisions is, texts stay where they are."""
    monkeypatch.setattr(joins, "FEW_IDS", most)
    a, b = made_up_text(1), made_up_text(2)
    docs = spark.createDataFrame([row(1, a), row(1, a), row(2, a), row(3, b), row(4, ""),
                                  row(5, None)], SCHEMA)
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        good = pipeline.keep_good_quality(spark, docs, folder)
        assert sorted(r.doc_id for r in good.collect()) == [1, 1, 2, 3]
        plan = good._jdf.queryExecution().executedPlan().toString()
        assert ("SortMergeJoin" in plan) == (most == 1)
        left = pipeline.keep_one_of_each_group(spark, docs, folder)
        assert sorted(r.text or "" for r in left.collect()) == sorted(["", a, b])


def test_columns_keep_their_values(spark, folder):
    line = "a line that many documents share, long enough to count"
    docs = spark.createDataFrame([row(i, f"{line}\nown {i}") for i in range(6)], SCHEMA)
    left = pipeline.drop_shared_lines(spark, docs, folder)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {row(i, f"own {i}") for i in range(5)} | {
        row(5, f"{line}\nown 5")}


def test_empty_tables(spark, folder, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([row(i, made_up_text(i)) for i in range(4)] + [row(5, None)], SCHEMA)
    assert pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 4
    assert [r.copies for r in pipeline.mix_domains(spark, docs, str(tmp_path)).collect()] == [1] * 5


def test_benchmark_search_needs_no_package_on_the_workers(tmp_path):
    """Run from another folder, with the library on the driver's path only."""
    script = f"""
import sys
sys.path.append({ROOT!r})
import chatlake
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from chatlake.llm.decontamination import find_leaks
cloudpickle.register_pickle_by_value(chatlake)
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
text = "one two three four five six seven eight"
docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
items = spark.createDataFrame([(7, text, "")], "item_id long, question string, answer string")
print([r.item_id for r in find_leaks(docs, items).collect()])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, timeout=300,
                          capture_output=True, text=True)
    assert done.stdout.strip().endswith("[7]"), done.stderr[-2000:]


def test_long_runs_are_encoded_about_once():
    """Between words, a run of signs that no boundary divides must not be read again and again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counter = SplicingCounter(f.read(), chunk=1000, overlap=50)
    text = "word one, " * 500 + "-" * 30_000 + " word two." * 500
    encoder, read = counter.encoder, []
    expected = len(encoder.encode(text))

    class Recorder:
        def encode(self, part, **how):
            read.append(len(part))
            return encoder.encode(part, **how)

    counter.encoder = Recorder()
    assert counter.count(text) == expected
    assert sum(read) < 3 * len(text)
