"""Rebuild conversations from event logs and render them for training.

An event starts a message, appends a streamed piece to it, replaces it by an
edit, or clears it to be generated again.  Events are dealt by conversation
and sorted, so a task folds them as they pass and holds one message at a time,
however long the conversation is.  Ids pass Python as text: pandas would round
large numbers beside a null.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.common import written

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Break up control strings: one more backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as events; every row starts a message."""
    return conversations.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"),
                                F.lit("message").alias("kind"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, turn, seq, kind, role, text) into final messages
    and render them.

    Kinds: ``message`` starts a message, ``delta`` appends, ``edit`` replaces
    the text, ``regenerate`` clears it; other kinds are read as ``message``.
    Returns one row per message: conv_id, place (from 0), formatted, and the
    code points [loss_start, loss_end) of formatted to learn from (empty unless
    the role is assistant).  A conversation's text is its rows' joined in order.

    Null role and text count as empty; null turns come first; equal (turn, seq)
    are ordered by kind, role and text, and repeated ``message`` rows are turns
    of their own.  An empty table gives no rows; other columns are ignored."""
    order = ["conv_id", "turn", "seq", F.col("kind") != "message", "kind", "role", "text"]
    dealt = events.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("seq").cast("long"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("kind", "role", "text")]) \
        .repartition("conv_id").sortWithinPartitions(*order) \
        .withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, turn, place, role, parts = None, None, -1, "", []

        def rendered() -> tuple:
            head, body = f"{START}{escape_role(role)}\n", escape("".join(parts))
            size = len(body) if role == LEARNED_ROLE else 0
            return conversation, place, f"{head}{body}{END}\n", len(head), len(head) + size

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["conv_id", "place", "formatted", "loss_start", "loss_end"])

        for batch in batches:
            done = []
            for c, t, kind, who, text in zip(*[batch[name] for name in ("conv_id", "turn", "kind", "role", "text")]):
                same = place >= 0 and c == conversation
                if same and t == turn and kind in ("delta", "edit", "regenerate"):
                    if kind != "delta":
                        parts = []
                    parts.append(text)
                    continue
                if place >= 0:
                    done.append(rendered())
                place = place + 1 if same else 0
                conversation, turn, role, parts = c, t, who, [text]
            yield table(done)
        if place >= 0:
            yield table([rendered()])

    return dealt.mapInPandas(fold, "conv_id string, place long, formatted string, loss_start long, loss_end long") \
        .withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations, write them, and read turns and learned text back
    from the written text: one row of counts and digests per conversation."""
    stored = written(format_conversations(message_events(conversations)), "chat")

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, open_, turns, chars, loss_chars = None, False, 0, 0, 0
        said, learned = hashlib.sha256(), hashlib.sha256()

        def row() -> pd.DataFrame:
            return pd.DataFrame([{
                "conv_id": conversation, "n_turns": turns, "turns_sha256": said.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(), "formatted_chars": chars,
            }])

        for batch in batches:
            for c, text, start, end in zip(*[batch[name] for name in ("conv_id", "formatted", "loss_start", "loss_end")]):
                if not open_ or c != conversation:
                    if open_:
                        yield row()
                    conversation, open_, turns, chars, loss_chars = c, True, 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                for m in TURN.finditer(text):
                    turns += 1
                    said.update(f"{unescape_role(m[1])}\n{unescape(m[2])}\n".encode())
                loss = unescape(text[start:end])
                learned.update(loss.encode())
                loss_chars, chars = loss_chars + len(loss), chars + len(text)
        if open_:
            yield row()

    return stored.repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
            read_back, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long").withColumn("conv_id", F.col("conv_id").cast("long"))
