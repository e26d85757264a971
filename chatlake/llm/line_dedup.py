"""Drop lines that many documents share, keeping them in one document.

Plain DataFrame operations throughout: lines are compared by hashes, and what
comes back to a document is a small bitmap of its dropped lines, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLANKS = " \t\n\x0b\f\r"
_SALTS = 64


def _lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with common lines removed from the text, and ``n_lines, n_dropped``.

    A line counts by its key: white space stripped from both ends, A-Z
    lower-cased.  Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the document with the
    largest id.  A NULL or empty text is one empty line and comes back empty.
    Rows sharing an id are one document; rows with a NULL id keep all their
    lines and count for nothing.  Columns called ``n_lines`` or ``n_dropped``
    are replaced, all others stay.

    Hashes are range-partitioned and sorted by document, so one pass over a
    range meets the keeping document of each line first.  Before that, at most
    ``min_docs`` documents of each line and salt are kept: more can't change the
    answer, so a line found in a third of all documents doesn't fill a range.
    """
    keyed = docs.select(F.col(id_column).alias("_doc"), F.xxhash64(text_column).alias("_text"),
                        F.posexplode(_lines(F.col(text_column))).alias("_at", "_line"))
    key = F.translate(F.trim("_line", F.lit(_BLANKS)), _UPPER, _UPPER.lower())
    found = (keyed.where(F.col("_doc").isNotNull() & (F.length("_line") >= min_chars))
             .select("_doc", "_text", "_at", key.alias("_key"))
             .where(F.length("_key") >= min_chars)
             .select("_doc", "_text", "_at", F.xxhash64("_key").alias("_hash")))

    salt = F.pmod(F.xxhash64("_doc"), F.lit(_SALTS))
    holders = found.select("_hash", "_doc", salt.alias("_salt"))
    latest = Window.partitionBy("_hash", "_salt").orderBy(F.desc("_doc"))
    few = (holders.withColumn("_rank", F.dense_rank().over(latest))
           .where(F.col("_rank") <= min_docs).select("_hash", "_doc").distinct())
    stream = Window.partitionBy("_hash").orderBy(F.desc("_doc"))
    common = (few.repartitionByRange("_hash").sortWithinPartitions("_hash", F.desc("_doc"))
              .select("_hash", F.row_number().over(stream).alias("_nth"),
                      F.first("_doc").over(stream).alias("_keeper"))
              .where(F.col("_nth") == min_docs).select("_hash", "_keeper"))

    word = F.shiftright("_at", 6)
    bit = F.expr("shiftleft(1L, _at & 63)")
    bitmaps = (found.join(common, "_hash").where(F.col("_doc") != F.col("_keeper"))
               .groupBy("_doc", "_text", word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
               .groupBy("_doc", "_text")
               .agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_drop")))

    text = F.col(text_column)
    marked = docs.withColumns({"_doc": F.col(id_column), "_text": F.xxhash64(text_column)})
    lines = _lines(text)
    dropped = F.aggregate(F.map_values("_drop"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    kept = F.expr("filter(_lines, (line, at) -> "
                  "(shiftright(coalesce(_drop[shiftright(at, 6)], 0L), at & 63) & 1) = 0)")
    return (marked.join(bitmaps, ["_doc", "_text"], "left").withColumn("_lines", lines)
            .withColumns({"n_lines": F.size(lines).cast("long"),
                          "n_dropped": F.coalesce(dropped, F.lit(0)).cast("long"),
                          text_column: F.when(F.col("_drop").isNull(), F.coalesce(text, F.lit("")))
                          .otherwise(F.array_join(kept, "\n"))})
            .drop("_doc", "_text", "_drop", "_lines"))
