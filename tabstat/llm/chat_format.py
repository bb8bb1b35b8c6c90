"""Conversations as training text, with a mask of what the model is to learn.

A template says, as data, what stands before and after a turn of each role,
which role may follow which, and whose texts are learnt.  A state machine over
the roles checks the order of the turns; each turn becomes segments of text,
every one inside or outside the loss.  Texts may hold the template's own
control strings: these are escaped, so that the output can always be read
back turn by turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""
ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """How turns are marked.  ``marks`` gives each role the strings before and after its text.

    ``other`` does so for roles without marks of their own, with a string between the role's name and
    the text.  ``controls`` are the strings that no text may hold as they are; every opening but at
    most one, which is then that of texts that start with no control string, begins with one of them, and
    every closing ends a text with one.  ``follows`` has the roles that may come after each role, and
    first (``START``).
    """

    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    controls: tuple[str, ...]
    follows: Mapping[str, tuple[str, ...]]
    learnt: frozenset[str] = field(default_factory=lambda: frozenset({"assistant"}))


INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>\n"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")},
    other=("<<ROLE>>", "<</ROLE>>", "</s>"),
    controls=("<<SYS>>", "<</SYS>>", "<<ROLE>>", "<</ROLE>>", "[INST]", "[/INST]", "<s>", "</s>"),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escaped(text: Column, template: Template) -> Column:
    """The text with one more escape inside everything that is a control string, or an escaped one."""
    out = text
    for c in template.controls:
        parts = f"({re.escape(c[0])})({re.escape(ESCAPE)}*{re.escape(c[1:])})"
        out = F.regexp_replace(out, parts, f"$1{re.escape(ESCAPE)}$2")
    return out


def unescaped(text: str, template: Template) -> str:
    """The text that ``escaped`` was given."""
    for c in template.controls:
        parts = f"({re.escape(c[0])}){re.escape(ESCAPE)}({re.escape(ESCAPE)}*{re.escape(c[1:])})"
        text = re.sub(parts, r"\1\2", text)
    return text


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Each turn as segments of training text: conv_id, place (from 0), segments of (text, loss), problem.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    conversation's text is that of its segments, by place.  ``problem`` is null where the state machine
    allows the turn's role after the one before it, and else says what came after what; such turns are
    formatted like the others, for the caller to keep or drop their conversations.  Turns go by number,
    those that share one by role and text, those without one first; repeated rows are turns of their own.
    A null role or text counts as empty.  Rows without a conv_id make up one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag("role", 1).over(order)
    rows = rows.select("*", (F.row_number().over(order) - 1).alias("place"), before.alias("_before"))

    def segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    opening, between, closing = template.other
    text = escaped(F.col("text"), template)
    segments = F.array(segment(F.concat(F.lit(opening), escaped(F.col("role"), template), F.lit(between)), False),
                       segment(text, False), segment(F.lit(closing), False))
    for name, (opening, closing) in template.marks.items():
        marked = F.array(segment(F.lit(opening), False), segment(text, name in template.learnt), segment(F.lit(closing), False))
        segments = F.when(F.col("role") == name, marked).otherwise(segments)

    first = F.col("place") == 0
    allowed = first & F.col("role").isin(*template.follows[START])
    for name, then in template.follows.items():
        if name != START:
            allowed = allowed | (~first & (F.col("_before") == name) & F.col("role").isin(*then))
    problem = F.when(first, F.concat(F.lit("starts with "), "role")).otherwise(F.concat("role", F.lit(" after "), "_before"))
    return rows.select("conv_id", "place", segments.alias("segments"), F.when(~F.coalesce(allowed, F.lit(False)), problem).alias("problem"))


def read_turn(text: str, template: Template = INSTRUCTIONS) -> tuple[str, str]:
    """The role and the text of one formatted turn."""
    opening, between, closing = template.other
    if text.startswith(opening):
        role, body = text[len(opening):].split(between, 1)
        return unescaped(role, template), unescaped(body.removesuffix(closing), template)
    # The longest opening first: a shorter one may be its beginning.
    for role, (opening, closing) in sorted(template.marks.items(), key=lambda mark: -len(mark[1][0])):
        if text.startswith(opening) and text.endswith(closing):
            return role, unescaped(text[len(opening):len(text) - len(closing)], template)
    raise ValueError("not a turn of this template")


class Reading:
    """What has been read back of one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], template: Template) -> None:
        whole = "".join(s["text"] for s in segments)
        role, text = read_turn(whole, template)
        loss = unescaped("".join(s["text"] for s in segments if s["loss"]), template)
        self.turns += 1
        self.chars += len(whole)
        self.loss_chars += len(loss)
        self.said.update(f"{role}\n{text}\n".encode())
        self.learnt.update(loss.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.said.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.learnt.hexdigest(), "formatted_chars": self.chars}


DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What each formatted conversation says when read back, as counts and hashes to compare with the source.

    ``turns_sha256`` is that of role, newline, text, newline for every turn, ``loss_sha256`` that of all
    text under the loss mask.  A conversation's turns pass one by one, however many it has.
    """
    # The window asks for a conversation's turns together and in order; turns that are so already stay where they are.
    order = Window.partitionBy("conv_id").orderBy("place")
    turns = formatted.select("conv_id", F.row_number().over(order).alias("turn"), "segments")

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            done = []
            for conv_id, turn, segments in zip(*(column.to_pylist() for column in batch.columns)):
                if turn == 1:
                    done += [conv.row()] if conv else []
                    conv = Reading(conv_id)
                conv.add(segments, template)
            yield pa.RecordBatch.from_pylist(done, schema)
        if conv:
            yield pa.RecordBatch.from_pylist([conv.row()], schema)

    return turns.mapInArrow(digest, DIGESTS)
