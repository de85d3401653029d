"""Chat formatting from event logs.

A log holds, per conversation, messages as they were streamed: pieces of text, edits that replace a
message, and regenerations that start it anew. Events are dealt by conversation and sorted by
message and sequence, so one pass folds them into final messages while holding a single message,
however long a conversation is. Messages are then rendered with role marks; text that looks like a
control string of this or another common chat template is escaped so that it can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENTS = "conv_id, message, seq, kind, role, text"  # kind: delta, edit or regenerate
RENDERED = "conv_id long, message long, role string, rendered string, loss boolean"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
LEARNED_ROLE = "assistant"
BATCH = 1000

#: What follows the opening bracket of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE, UNESCAPE = re.compile(r"([<\[]\\*)" + CONTROL), re.compile(r"([<\[]\\*)\\" + CONTROL)
MESSAGE = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash between the bracket and the rest of every control string in ``text``."""
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return UNESCAPE.sub(r"\1", text)


def render_message(role: str, text: str) -> str:
    return f"<|role|>{escape(role)}<|text|>{escape(text)}<|end|>\n"


def read_message(rendered: str) -> tuple[str, str]:
    """The role and text of one rendered message."""
    role, text = MESSAGE.fullmatch(rendered).groups()
    return unescape(role), unescape(text)


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Fold sorted events into (conversation, message, role, text); one message is held at a time."""
    at, role, pieces = None, "", []
    for batch in batches:
        for conv, message, kind, event_role, text in batch.itertuples(index=False):
            if (conv, message) != at:
                if at is not None:
                    yield *at, role, "".join(pieces)
                at, role, pieces = (conv, message), "", []
            role = event_role or role
            if kind != "delta":  # an edit or a regeneration replaces what was there
                pieces = []
            pieces.append(text or "")
    if at is not None:
        yield *at, role, "".join(pieces)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[3]) if isinstance(row[3], str) else 0
        if len(held) == BATCH or chars > 1 << 22:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    yield pd.DataFrame(held, columns=columns)


def format_events(events: DataFrame) -> DataFrame:
    """Rendered messages of an event log (columns ``EVENTS``), each conversation's in order.

    Concatenating ``rendered`` gives the conversation; ``loss`` marks the messages to learn from.
    A null text is empty, a null role keeps the message's earlier role (else empty), and events with
    equal message and sequence follow kind, role and text. Null conversation ids are one
    conversation with id null, as are null message numbers one message; the smallest long counts as
    null in both. Other columns are ignored.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((conv, message, role, render_message(role, text), role == LEARNED_ROLE)
                for conv, message, role, text in _messages(batches))
        yield from _frames(rows, ["conv_id", "message", "role", "rendered", "loss"])

    order = ["conv_id", "message", "seq", "kind", "role", "text"]
    known = events.select(*order).fillna(NULL, ["conv_id", "message"])
    dealt = known.repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("conv_id", "message", "kind", "role", "text").mapInPandas(fold, RENDERED).withColumns(
        {c: F.nullif(F.col(c), F.lit(NULL)) for c in ("conv_id", "message")})


NULL = -(1 << 63)  # stands in for a null id while pandas holds the rows, which would make all ids beside a null floats


def digest(rendered: DataFrame) -> DataFrame:
    """Read conversations back from ``format_events``: turns and learned text as hashes and lengths.

    It must follow ``format_events`` directly, whose partitions hold whole conversations in order.
    """
    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            at, turns = None, 0
            for batch in batches:
                for conv, formatted, loss in zip(batch["conv_id"], batch["rendered"], batch["loss"]):
                    if conv != at:
                        if turns:
                            yield at, turns, said.hexdigest(), learned, loss_said.hexdigest(), chars
                        at, turns, learned, chars, said, loss_said = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                    role, text = read_message(formatted)
                    turns, chars = turns + 1, chars + len(formatted)
                    said.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                    if loss:
                        learned += len(text)
                        loss_said.update(text.encode("utf-8", "replace"))
            if turns:
                yield at, turns, said.hexdigest(), learned, loss_said.hexdigest(), chars

        yield from _frames(rows(), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = rendered.select("conv_id", "rendered", "loss").fillna(NULL, ["conv_id"]).mapInPandas(read_back, DIGEST)
    return found.withColumn("conv_id", F.nullif(F.col("conv_id"), F.lit(NULL)))
