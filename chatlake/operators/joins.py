"""The loader's two joins: attach messages, and drop IDs already loaded; joins by few IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# IDs that are sent to all rows; more of them are joined by a shuffle.
FEW_IDS = 2_000_000


def sent_if_few(ids: DataFrame, most: int | None = None) -> DataFrame:
    """``ids`` for a join with long rows: up to ``most`` (``FEW_IDS``) go to the rows.

    Spark decides by bytes and would soon shuffle all texts to meet a few MB of IDs.
    ``ids`` is counted here and read again by the join, so it should be stored.
    """
    return F.broadcast(ids) if ids.count() <= (FEW_IDS if most is None else most) else ids


def enrich_left_join(predictions: DataFrame, messages: DataFrame, ref: str = "ID_CHATLOG",
                     message_key: str = "ID",
                     message_columns: Sequence[str] | None = None) -> DataFrame:
    """Left join predictions to (already unique) messages on ``ref == message_key``.

    Predictions without a message keep NULL message columns; messages without a
    prediction vanish.  Where both sides have a column the prediction's wins, so
    only the message's other columns are added.  A NULL reference matches
    nothing, so those rows bypass the join instead of all hashing into one
    join partition; both branches share one evaluation of ``predictions``
    (Spark reuses the identical exchange), and AQE's skew handling splits a
    single hot reference.
    """
    if message_columns is None:
        message_columns = [c for c in messages.columns
                           if c != message_key and c not in predictions.columns]
    right = messages.select(F.col(message_key).alias("_msg_key"),
                            *[F.col(c) for c in message_columns])
    known = predictions.where(F.col(ref).isNotNull())
    joined = (known.join(right, known[ref] == right["_msg_key"], "left")
              .select(*[known[c] for c in predictions.columns],
                      *[right[c] for c in message_columns]))
    types = dict(right.dtypes)
    unknown = predictions.where(F.col(ref).isNull()).select(
        *predictions.columns, *[F.lit(None).cast(types[c]).alias(c) for c in message_columns])
    return joined.unionByName(unknown)


def missing_reference(predictions: DataFrame, keys: DataFrame, ref: str = "ID_CHATLOG",
                      key: str = "ID") -> DataFrame:
    """Rows of ``predictions`` whose ``ref`` matches no ``keys.key`` (NULL matches nothing).

    NULL references are answered without the join, so they never crowd one
    join partition.
    """
    right = keys.select(F.col(key).alias("_msg_key"))
    known = predictions.where(F.col(ref).isNotNull())
    absent = known.join(right, known[ref] == right["_msg_key"], "left_anti")
    return absent.unionByName(predictions.where(F.col(ref).isNull()))


def _keyed(df: DataFrame, key: str) -> DataFrame:
    """``df`` with text join keys on which NULL equals NULL: (key or '', key IS NULL)."""
    return (df.withColumn("_k", F.coalesce(F.col(key).cast("string"), F.lit("")))
            .withColumn("_k_null", F.col(key).isNull()))


def loaded_keys(batch: DataFrame, loaded: DataFrame, key: str = "ID") -> DataFrame:
    """The distinct keys of ``batch`` that ``loaded`` holds (NULL matches NULL).

    ``loaded`` (all of silver) is only scanned, never shuffled whole: it is
    semi-joined against the batch's distinct keys, which AQE broadcasts when
    they are small at run time and shuffles otherwise; only the hits are then
    deduplicated.
    """
    batch_keys = _keyed(batch, key).select("_k", "_k_null").distinct()
    return (_keyed(loaded, key).select("_k", "_k_null")
            .join(batch_keys, ["_k", "_k_null"], "left_semi").distinct())


def exclude_loaded(batch: DataFrame, loaded: DataFrame, key: str = "ID") -> DataFrame:
    """Rows of ``batch`` whose ``key`` does not occur in ``loaded`` (NULL matches NULL)."""
    return (_keyed(batch, key).join(loaded_keys(batch, loaded, key), ["_k", "_k_null"],
                                    "left_anti")
            .drop("_k", "_k_null"))


def only_loaded(batch: DataFrame, loaded: DataFrame, key: str = "ID") -> DataFrame:
    """Rows of ``batch`` whose ``key`` occurs in ``loaded`` (NULL matches NULL)."""
    return (_keyed(batch, key).join(loaded_keys(batch, loaded, key), ["_k", "_k_null"],
                                    "left_semi")
            .drop("_k", "_k_null"))
