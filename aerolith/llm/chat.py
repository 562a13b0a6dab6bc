"""Conversations as training texts that can be parsed back exactly.

A user's turn is ``[INST] text [/INST]``, an assistant's is `` text </s>``, and
any other role's is ``<<role>> text <</>>``.  The rendered text is parsed again
by the same grammar.  Turns that don't come back as they were hold control
strings of their own; these are escaped by a backslash after their first
character, and the text is rendered and compared again until all turns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A control string's first character, backslashes, and the rest of it.
_CONTROL = r"(?=/?INST\]|/?s>|<|>)"
_PLAIN = re.compile(r"([\[<>]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([\[<>]\\*)\\" + _CONTROL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _marks(role: str) -> tuple[str, str]:
    if role == "user":
        return "[INST] ", " [/INST]"
    if role == "assistant":
        return " ", " </s>"
    return f"<<{role}>> ", " <</>>"


def parse(text: str) -> list[tuple[str, int, int]] | None:
    """Role, start and stop of each turn's text; None if the grammar doesn't fit."""
    turns, at = [], 0
    while at < len(text):
        if text.startswith("<<", at):
            end = text.find(">> ", at)
            if end < 0:
                return None
            role = unescape(text[at + 2:end])
            start, close = end + 3, " <</>>"
        else:
            role = "assistant" if text[at] == " " else "user"
            begin, close = _marks(role)
            if not text.startswith(begin, at):
                return None
            start = at + len(begin)
        stop = text.find(close, start)
        if stop < 0:
            return None
        turns.append((role, start, stop))
        at = stop + len(close)
    return turns


def read_turns(text: str) -> list[Turn] | None:
    """The turns of a rendered text as they were before rendering."""
    turns = parse(text)
    return None if turns is None else [(role, unescape(text[a:b])) for role, a, b in turns]


def render(turns: list[Turn]) -> str:
    """The turns as one text from which ``read_turns`` gives the same turns."""

    def text(turns: list[Turn], escaped: set[int]) -> str:
        parts = []
        for i, (role, words) in enumerate(turns):
            if i in escaped:
                role, words = escape(role) if role not in ("user", "assistant") else role, escape(words)
            begin, close = _marks(role)
            parts += begin, words, close
        return "".join(parts)

    escaped: set[int] = set()
    while read_turns(out := text(turns, escaped)) != turns:
        conflicts = {i for i, turn in enumerate(turns) if read_turns(text([turn], set())) != [turn]}
        escaped = conflicts if conflicts - escaped else set(range(len(turns)))
    return out


def _render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loss = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        texts = [render([(t["role"] or "", t["text"] or "") for t in turns]) for turns in batch.column(1).to_pylist()]
        spans = [[{"start": a, "stop": b} for role, a, b in parse(t) if role == "assistant"] for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(spans, loss)],
                                         names=["conv_id", "formatted", "loss"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: each conversation as one training text.

    ``loss`` lists the places of the assistant's texts, as code points from
    ``start`` up to ``stop``.  Rows are ordered by turn, then role and text,
    nulls first; rows that repeat are turns of their own.  Null roles and texts
    count as empty, rows with a null conv_id form one conversation, and other
    columns play no part.  One conversation is formatted by one task.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        _render, "conv_id long, formatted string, loss array<struct<start: int, stop: int>>")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their texts.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped texts under the loss mask.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["stop"]]) for s in loss)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv, len(turns), sha256(said.encode()).hexdigest(), len(learnt),
                             sha256(learnt.encode()).hexdigest(), len(text)))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
