"""Chat examples: every assistant turn is a target, all turns before it its context.

A conversation with n replies becomes n examples.  In each one only the last
reply is trainable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer chat models; in a text they must not count as such.
CONTROL = (
    START, SEPARATOR, END,
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
#: An invisible character that breaks up a control string.
JOINER = "\u2060"

_tails = "|".join(sorted((re.escape(c[1:]) for c in set(CONTROL)), key=len, reverse=True))
_plain = re.compile(rf"([<\[])({JOINER}*)(?={_tails})")
_broken = re.compile(rf"([<\[]{JOINER}*){JOINER}(?={_tails})")

#: Characters of context that leave a task together, about.
CHARS = 1 << 20

EXAMPLES = "conv_id string, position long, context string, target string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """``text`` with a joiner put into every control string; one that has joiners gets one more."""
    return _plain.sub(rf"\1\2{JOINER}", text)


def unescape(text: str) -> str:
    return _broken.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"{START}{escape(role)}{SEPARATOR}{escape(text)}{END}"


def read_turn(segment: str) -> tuple[str, str]:
    """The role and text that ``format_turn`` was given."""
    role, text = segment[len(START) : -len(END)].split(SEPARATOR, 1)
    return unescape(role), unescape(text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of all turns in ``formatted``; control strings inside texts are escaped and end none."""
    return [read_turn(turn + END) for turn in formatted.split(END)[:-1]]


def in_order(conversations: DataFrame) -> DataFrame:
    """Rows with each conversation together, by turn (null first), then role and text; ``conv_id`` as text, which keeps nulls apart."""
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text")


def examples(conversations: DataFrame) -> DataFrame:
    """A row for each assistant turn: ``conv_id, position, context, target, loss_start, loss_end``.

    ``position`` counts a conversation's turns from 0.  ``context`` holds all
    turns before the reply and ``target`` the reply's own; the characters of
    ``target`` from ``loss_start`` to ``loss_end`` are trainable.  Turns after the last
    reply belong to no example: they follow in a row whose ``target`` is null.

    Null roles and texts count as empty, rows without conv_id are one
    conversation, and turns with the same number are all kept, in the order of role and text.
    Examples stay in the order of conversation and position within each partition.  A
    task holds a few examples at a time; all of them together grow with the square
    of a conversation's length.  An empty table gives no rows.
    """
    columns = [column.split()[0] for column in EXAMPLES.split(", ")]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        conv, position, context, open_turns = None, 0, "", False
        for frame in frames:
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != conv:
                    if open_turns:
                        yield conv, position, context, None, None, None
                    conv, position, context = conv_id, 0, ""
                turn = format_turn(role or "", text or "")
                open_turns = role != "assistant"
                if not open_turns:
                    yield conv_id, position, context, turn, turn.index(SEPARATOR) + len(SEPARATOR), len(turn) - len(END)
                context += turn
                position += 1
        if open_turns:
            yield conv, position, context, None, None, None

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, chars = [], 0
        for row in rows(frames):
            waiting.append(row)
            chars += len(row[2])
            if chars > CHARS:
                yield pd.DataFrame(waiting, columns=columns)
                waiting, chars = [], 0
        if waiting:
            yield pd.DataFrame(waiting, columns=columns)

    made = in_order(conversations).mapInPandas(expand, EXAMPLES)
    return made.withColumn("conv_id", F.col("conv_id").cast("long"))
