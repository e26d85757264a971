"""Format conversations as training windows within a token budget.

Prefix sums of the turns' tokens choose where a window ends, always between two
turns.  Each later window opens with the system turn and a limited stretch of
the latest turns again; what it repeats is context only and never trained on
twice.

A turn is written as a line ``### Role:``, its text, `` </turn>`` and a newline.
Inside texts a backslash is put before every backslash, ``#`` and ``<``, so no
text can contain a control string and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.token_counts import count_tokens

_SPECIAL = re.compile(r"([\\#<])")
_ESCAPED = re.compile(r"\\([\\#<])")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?) </turn>\n", re.S)
WINDOW_FIELDS = ("conv_id long, window long, text string, "
                 "loss array<struct<start: long, end: long>>, n_tokens long, n_repeated long")


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _role(role: str) -> str:
    return escape(role).replace(":", "\\:")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends."""
    head = f"### {_role(role)}: "
    body = escape(text)
    return f"{head}{body} </turn>\n", len(head), len(head) + len(body)


def read_turns(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and start and end of the text, for each turn of a window."""
    return [(unescape(m[1].replace("\\:", ":")), unescape(m[2]), m.start(2), m.end(2))
            for m in _TURN.finditer(text)]


class _Windows:
    """Collects the turns of one conversation and gives out its windows."""

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.number = 0
        self.system: tuple | None = None
        self.turns: list[tuple] = []  # role, text, tokens before the end of this turn
        self.fresh = 0  # turns at the front that an earlier window has had
        self.total = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        if self.system is None and not self.total and not self.turns and role == "system":
            self.system = (role, text, tokens)
            return
        room = self.budget - (self.system[2] if self.system else 0)
        start = self.turns[0][2] - self.turns[0][3] if self.turns else self.total
        if len(self.turns) > self.fresh and self.total + tokens - start > room:
            yield self.window()
            # Repeat the latest turns as far as history and the new turn's room allow.
            limit = min(self.history, room - tokens)
            keep = [t for t in self.turns if self.total - (t[2] - t[3]) <= limit]
            self.turns, self.fresh = keep, len(keep)
        self.total += tokens
        self.turns.append((role, text, self.total, tokens))

    def window(self) -> tuple:
        repeated = self.fresh + (self.system is not None and self.number > 0)
        turns = ([self.system] if self.system else []) + self.turns
        parts, loss, at = [], [], 0
        for i, (role, text, *_) in enumerate(turns):
            written, start, end = format_turn(role, text)
            if role == "assistant" and i >= self.fresh + (self.system is not None):
                loss.append({"start": at + start, "end": at + end})
            parts.append(written)
            at += len(written)
        tokens = sum(t[3] for t in self.turns) + (self.system[2] if self.system else 0)
        row = (self.conv_id, self.number, "".join(parts), loss, tokens, repeated)
        self.number += 1
        return row

    def close(self) -> Iterator[tuple]:
        if len(self.turns) > self.fresh or self.system and not self.number:
            yield self.window()


def format_windows(turns: DataFrame, model_path: str, budget: int = 4096,
                   history: int = 512) -> DataFrame:
    """Windows of at most ``budget`` tokens from ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``loss`` (where in
    ``text`` the trained assistant texts lie, still escaped), ``n_tokens`` and
    ``n_repeated`` (turns at the front that an earlier window had).  Every turn
    is new in exactly one window.  The first turn is the system turn if its role
    is ``system``; it opens every window.  At most ``history`` tokens of earlier
    turns are repeated.  A turn longer than the budget gets a window of its own,
    whole.  Budgets count the tokens of texts, not those of the turn marks.

    A NULL text is empty, a NULL role is ``user``, and rows with a NULL
    conversation form one of their own.  Rows with the same turn number stay,
    ordered by role and text.  Other columns are ignored.  Conversations are
    read as a sorted stream, one window in memory at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("user")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(rows, model_path, output="tokens")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.split()[0] for f in re.split(r", (?![^<]*>)", WINDOW_FIELDS)]
        current: _Windows | None = None
        for batch in batches:
            out: list[tuple] = []
            # NULL ids arrive as NaN or None; both stand for the same conversation.
            ids = batch["conv_id"].astype("Int64")
            for conv, role, text, tokens in zip(ids, batch["role"], batch["text"],
                                                batch["tokens"]):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or current.conv_id != conv:
                    if current:
                        out.extend(current.close())
                    current = _Windows(conv, budget, history)
                out.extend(current.add(role, text, int(tokens)))
            yield _frame(out, columns)
        if current:
            yield _frame(list(current.close()), columns)

    return (counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, WINDOW_FIELDS))


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, by conversation."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None

        def row() -> tuple:
            conv, n, turns, chars, loss, size = current
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            out = []
            for conv, text, spans, repeated in zip(batch["conv_id"].astype("Int64"), batch["text"],
                                                   batch["loss"], batch["n_repeated"]):
                conv = None if pd.isna(conv) else int(conv)
                if current is None or current[0] != conv:
                    if current:
                        out.append(row())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in read_turns(text)[repeated:]:
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = unescape(text[span["start"]:span["end"]])
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            yield _digests(out)
        if current:
            yield _digests([row()])

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))


def _digests(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                       "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})
