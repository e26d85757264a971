"""Turn raw documents into a weighted training corpus, stage by stage.

Each stage takes the documents that the one before kept and reads the other
tables (labels, benchmark) from the folder.  Between stages the documents lie as
Parquet in the session's shared checkpoint folder.

Decisions hold for a document's id and text together.  So documents without an id,
and different texts that share one, are judged each by itself.  A NULL text counts as
empty.  Every stage keeps all columns, whatever their names, and returns an empty table
for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.decontamination import find_leaks, split_item
from chatlake.llm.line_dedup import drop_common_lines
from chatlake.llm.mixing import mix_to_targets
from chatlake.llm.quality_model import classify
from chatlake.llm.queries import DOMAIN_TARGETS, domain_sample
from chatlake.llm.simhash import near_duplicates
from chatlake.operators.joins import sent_if_few
from chatlake.sources.workspace import materialize


_ROW = "_id_and_text"


def _marked(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.xxhash64("doc_id", "text"))


def _without(marked: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose mark is not in ``dropped.doc_id``.

    The marks are sent to the texts, not the reverse, unless there are very many.
    """
    marks = materialize(dropped.select(F.col("doc_id").alias(_ROW)).distinct())
    return marked.join(sent_if_few(marks), _ROW, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity under a model of trusted text is too high.

    Without trusted texts, only those without any word go.
    """
    marked = _marked(docs)
    labels = (marked.select("doc_id", _ROW)
              .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
              .select(F.col(_ROW).alias("doc_id"), "quality", "toxic"))
    verdicts = classify(marked, labels, id_column=_ROW)
    return _without(marked, verdicts.where("NOT accepted")).drop(_ROW)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that five documents or more share from all but one of them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.lit(0).alias("_"), *others).alias("_rest")
    kept = drop_common_lines(docs.select("doc_id", "text", rest))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"),
           "n_chars": F.length("text").cast("long").alias("n_chars")}
    return kept.select(*[new.get(c, F.col(f"_rest.`{c}`")) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and of rows that are repeated."""
    marked = _marked(docs)
    groups = near_duplicates(marked, shingle=4, max_bits=4, id_column=_ROW)
    kept = _without(marked, groups.where("component_id < doc_id"))
    repeated = sent_if_few(
        materialize(marked.groupBy(_ROW).count().where("count > 1").select(_ROW)))
    return (kept.join(repeated, _ROW, "left_anti")
            .unionByName(kept.join(repeated, _ROW, "left_semi").dropDuplicates([_ROW])).drop(_ROW))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = _marked(docs)
    question, answer = split_item(F.col("text"))
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(
        "item_id", question.alias("question"), answer.alias("answer"))
    return _without(marked, find_leaks(marked, items, id_column=_ROW)).drop(_ROW)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its rate and number of copies, and drop those with none.

    The fraction of a rate is the chance of one more copy, drawn by a hash of
    the text, so a rerun draws the same.  Clean documents have a copy at least.
    Without labels every document has one.
    """
    labelled = domain_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    mixed = mix_to_targets(docs, labelled, DOMAIN_TARGETS, whole="clean")
    chance = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) / 1_000_000
    return (mixed.withColumn("copies", F.floor(F.col("rate") + chance).cast("long"))
            .where("copies > 0"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
