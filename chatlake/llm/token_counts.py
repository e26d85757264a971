"""Count tokens of whole texts, splicing huge ones from overlapping chunks.

A boundary between two characters is stable when no piece of the vocabulary
contains the two side by side: no merge can ever cross it, so what follows is
encoded alike whatever comes before.  Two overlapping chunks that share such a
boundary can be joined there and give exactly the tokens of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class SplicingCounter:
    """Token counts by a byte-pair model that leaves the text's characters as they are."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = spec.normalizer_spec
        self.splices = (spec.trainer_spec.model_type == spec.trainer_spec.BPE
                        and not normal.precompiled_charsmap and not normal.remove_extra_whitespaces
                        and not spec.trainer_spec.treat_whitespace_as_suffix
                        and spec.trainer_spec.byte_fallback)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        self.joined = {pair for piece in spec.pieces if piece.type in (piece.NORMAL,
                                                                      piece.USER_DEFINED)
                       for pair in zip(piece.piece.replace("▁", " "),
                                       piece.piece.replace("▁", " ")[1:])}

    def boundary(self, text: str, after: int, before: int) -> int | None:
        """The first stable boundary strictly between two positions."""
        # A literal U+2581 is encoded like a space.
        part = text[after:before].replace("▁", " ")
        return next((after + i for i, pair in enumerate(zip(part, part[1:]), 1)
                     if pair not in self.joined), None)

    def count(self, text: str | None) -> int:
        """Tokens of the whole text, none for a NULL or empty one."""
        if not text:
            return 0
        if len(text) <= self.chunk + self.overlap or not self.splices:
            return len(self.encoder.encode(text))
        total, start, since = 0, 0, 0
        while True:
            overlap = self.overlap
            while True:
                nominal, end = start + self.chunk, start + self.chunk + overlap
                cut = None if end >= len(text) else self.boundary(text, nominal, end)
                if cut is not None or end >= len(text):
                    break
                overlap *= 4  # nothing to align on: look further
            pieces = self.encoder.encode(text[start:end], return_type="proto").pieces
            first = len(text[start:since].encode())
            total += self._between(pieces, first,
                                   len(text[start:cut].encode()) if cut else float("inf"))
            if cut is None:
                return total
            # After a long search for the cut, begin shortly before it, not where the search began.
            start, since = max(nominal, cut - self.overlap), cut

    @staticmethod
    def _between(pieces, first: int, end: float) -> int:
        """Pieces that begin in a range of bytes; both chunks must have a piece beginning at its ends."""
        low, high = 0, len(pieces)
        while first > 0 and pieces[low].begin < first:
            low += 1
        while high > low and pieces[high - 1].begin >= end:
            high -= 1
        if (first > 0 and pieces[low].begin != first
                or high < len(pieces) and pieces[high].begin != end):
            raise AssertionError("chunks disagree at a boundary that no piece can cross")
        return high - low


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in the column ``output``.

    ``model_path`` names a sentencepiece model on the machine that plans the
    job; its content (well under a MB) is sent along, so executors need no copy.
    Begin and end tokens are not counted, and a NULL or empty text has none.
    Every other column stays; one already called ``output`` is replaced.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = SplicingCounter(model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(output, tokens(F.col(text_column).cast("string")))
