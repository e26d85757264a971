"""Find licence names and notices in documents by votes on diagonals.

Every run of two or three words of a document is joined with the same runs in the
templates.  A hit at word p that stands at word q of a template votes for a copy
that starts at p - q.  Inserted or missing words shift the start a little, so votes for
neighbouring starts count together.  Copies with enough votes are then compared with
the template word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hashing import combine, text_buffer, word_ids, words
from chatlake.sources.workspace import materialize

# Names of licences that count wherever they stand, word for word.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# How works state their licence; copies may differ in a few words.
NOTICES = [
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a "
               "copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                 "License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                 "License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Share of a notice's words, and of the words that the copy spans, that must agree.
LEAST_SHARE = 0.9
_NOTICE_RUN = 3
_SLICE = 1 << 17
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a blank.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _runs(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, place and identifier of every run of two words, then of three."""
    data, offsets = text_buffer(column)
    data = _PLAIN[data]
    starts, ends, texts = words(data, offsets)
    places = np.arange(len(starts)) - np.searchsorted(texts, texts)
    single = word_ids(data, starts, ends)
    pairs = combine(single[:-1], single[1:])
    out = []
    for ids, more in ((pairs, 1), (combine(pairs[:-1], single[2:]), 2)):
        whole = np.flatnonzero(texts[more:] == texts[:len(ids)])
        out.append((texts[whole], places[whole], ids[whole].view(np.int64)))
    return out


def _template_runs(templates: Sequence[tuple[str, str]], kind: int) -> Iterator[tuple]:
    """``run, template, at`` for each run of two (``kind`` 0) or three words (1)."""
    texts, places, ids = _runs(pa.array([text for _, text in templates], pa.string()))[kind]
    yield from zip(ids.tolist(), texts.tolist(), places.tolist())


def _document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for kind, (texts, places, ids) in enumerate(_runs(batch.column(1))):
            for at in range(0, len(ids), _SLICE):
                part = slice(at, at + _SLICE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[texts[part]]), pa.array(places[part]), pa.array(ids[part]),
                     pa.array(np.full(len(ids[part]), kind))], names=["key", "place", "run", "kind"])


def _share(copy: list[str], notice: list[str]) -> float:
    """Share of the notice's words, or of those between the outer ones found, that agree."""
    blocks = SequenceMatcher(None, copy, notice, autojunk=False).get_matching_blocks()[:-1]
    if not blocks:
        return 0.0
    span = blocks[-1].a + blocks[-1].size - blocks[0].a
    return sum(b.size for b in blocks) / max(span, len(notice))


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document with the licences that it names or states.

    Columns: the id; ``n_words``; ``n_phrases``, the places where a phrase stands word
    for word, with the first and last word number where one starts (``first_word``,
    ``last_word``, else NULL); their labels (``phrase_labels``), those and the labels of
    notices found (``labels``), sorted; and ``score``, the share of words in which the
    closest notice agrees (0 without one).

    Words are runs of letters and digits, any character beyond ASCII among them, with
    A-Z in lower case.  ``phrases`` and ``notices`` hold labels and texts, of at least
    two and three words.  A NULL text counts as empty; rows that repeat an id are judged
    each by its own text; other columns are ignored.
    """
    spark = docs.sparkSession
    phrase_words, notice_words = ([_WORD.findall(text.lower()) for _, text in part]
                                  for part in (phrases, notices))
    if min(map(len, phrase_words), default=2) < 2 or min(map(len, notice_words), default=3) < 3:
        raise ValueError("phrases need two words and notices three")
    templates = []
    for run, template, at in _template_runs(phrases, 0):
        templates.append((run, 0, template, at, len(phrase_words[template]) - 1, 1))
    for run, template, at in _template_runs(notices, 1):
        size = len(notice_words[template])
        edits = int(size * (1 - LEAST_SHARE) + 1e-9)
        # An edited word spoils three runs at most.
        templates.append((run, 1, template, at, max(1, size - 2 - 3 * edits), edits + 1))
    # The templates came as lists, so their runs are few enough to be sent to every task.
    runs = spark.createDataFrame(
        templates, "run long, kind long, template long, at long, needed long, width long")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    hits = (texts.select("key", "text")
            .mapInArrow(_document_runs, "key long, place long, run long, kind long")
            .join(F.broadcast(runs), ["run", "kind"])
            .groupBy("key", "kind", "template", "needed", "width",
                     (F.col("place") - F.col("at")).alias("start"))
            .agg(F.collect_set("at").alias("found")))
    hits = materialize(hits)

    named = (hits.where("kind = 0 AND size(found) = needed").groupBy("key")
             .agg(F.count(F.lit(1)).alias("n_phrases"), F.min("start").alias("first_word"),
                  F.max("start").alias("last_word"), F.collect_set("template").alias("named")))
    band = F.floor(F.col("start") / F.col("width"))
    stated = (hits.where("kind = 1").withColumn("band", F.explode(F.array(band, band + 1)))
              .groupBy("key", "template", "needed", "band")
              .agg(F.min("start").alias("low"), F.max("start").alias("high"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"))
              .where("votes >= needed").groupBy("key")
              .agg(F.collect_set(F.struct("template", "low", "high")).alias("stated")))
    # Stored, the finds have a known size: few of them are sent to the texts, not the reverse.
    finds = materialize(named.join(stated, "key", "full"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            counts = np.bincount(words(_PLAIN[data], offsets)[2], minlength=batch.num_rows)
            base, every, scores = [], [], []
            for i, (named, stated) in enumerate(zip(batch.column("named").to_pylist(),
                                                    batch.column("stated").to_pylist())):
                labels = {phrases[t][0] for t in named or []}
                base.append(",".join(sorted(labels)))
                best = 0.0
                if stated:
                    found = _WORD.findall(data[offsets[i]:offsets[i + 1]].tobytes().lower().decode())
                    for copy in stated:
                        notice = notice_words[copy["template"]]
                        low, high = max(copy["low"], 0), copy["high"] + len(notice)
                        share = _share(found[low:high], notice)
                        if share >= LEAST_SHARE:
                            labels.add(notices[copy["template"]][0])
                            best = max(best, share)
                every.append(",".join(sorted(labels)))
                scores.append(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts.astype(np.int64)), batch.column("n_phrases"),
                 batch.column("first_word"), batch.column("last_word"), pa.array(base, pa.string()),
                 pa.array(every, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels",
                       "labels", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.join(finds, "key", "left")
            .select("id", "text", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
                    "first_word", "last_word", "named", "stated")
            .mapInArrow(judge, f"id {kind}, n_words long, n_phrases long, first_word long, "
                        "last_word long, phrase_labels string, labels string, score double")
            .withColumnRenamed("id", id_column))
