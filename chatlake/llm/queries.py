"""The operators with production parameters, over the tables of a folder.

Each function takes the session and the folder and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.decontamination import find_leaks, split_item
from chatlake.llm.license_scan import scan_licenses
from chatlake.llm.line_dedup import drop_common_lines
from chatlake.llm.mixing import mix_to_targets
from chatlake.llm.quality_model import classify
from chatlake.llm.rule_anomalies import judge_documents
from chatlake.llm.simhash import near_duplicates
from chatlake.llm.substring_dedup import remove_repeated_passages
from chatlake.llm.suffix_dedup import remove_repeated_strings
from chatlake.llm.token_counts import count_tokens

# Expected shares of all tokens after mixing; no clean document is used less than once.
# Clean documents have a small chance of being low in quality too, so that share can't be near 0.
DOMAIN_TARGETS = {"clean": 0.95, "low_quality": 0.05, "toxic": 0.0}
CONTEXT_TOKENS = 4096
# Documents that the domain classifier learns from, at most.
DOMAIN_SAMPLE = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it exceeds one context."""
    docs = count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                       .alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text without passages of 20 words seen before."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def anomalous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each text, and whether rules and isolation forest keep it."""
    return judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def domain_of(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity labels; a document's worst label counts."""
    worst = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"),
                                         F.max("toxic").alias("toxic"))
    return worst.select("doc_id", F.when(F.col("toxic") == 1, "toxic")
                        .when(F.col("quality") == 0, "low_quality")
                        .when(F.col("quality") == 1, "clean").alias("domain"))


def domain_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, domain`` of at most ``DOMAIN_SAMPLE`` labelled documents.

    The sample's ids are few enough to be sent to every task, so no text is
    shuffled to find them.
    """
    known = domain_of(labels).where("doc_id IS NOT NULL AND domain IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOMAIN_SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that domains meet their target shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    labelled = domain_sample(docs, _table(spark, folder, "labels"))
    return mix_to_targets(docs, labelled, DOMAIN_TARGETS, whole="clean").drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item found in a document."""
    question, answer = split_item(F.col("text"))
    items = _table(spark, folder, "benchmark").select("item_id", question.alias("question"),
                                                      answer.alias("answer"))
    return find_leaks(_table(spark, folder, "documents"), items)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each text under a model of trusted text, and the verdict."""
    return classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text without lines that five documents or more share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of each document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text without 200-byte strings that occur twice."""
    kept = remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_bytes", size.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or states."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word",
                        "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score")
