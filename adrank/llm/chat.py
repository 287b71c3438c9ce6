"""Chat transcripts from a declarative template, with loss flags and turn-order checks.

A conversation runs through a state machine over its roles while its turns are
written as segments: a header, the turn's text and a footer, each with a flag that
says whether training computes a loss on it. Control strings inside texts are
broken up by backslashes, so no text can pose as a turn, and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START = ""
SEGMENTS = "conv_id {id}, turn_no long, segment int, text string, loss boolean, turn_error boolean"


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles carry a loss, and which role may follow which."""

    opening: str = "### "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("### ", "</turn>")
    loss_roles: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escape(self, text: str) -> str:
        """Double backslashes, and put one after the first character of each control string."""
        controls = "|".join(map(re.escape, self.controls))
        return re.sub(rf"(\\)|(?=(?:{controls}))(.)", lambda m: m.group() + "\\", text, flags=re.DOTALL)

    def header(self, role: str) -> str:
        """The line that opens a turn; all but plain word characters of the role are escaped."""
        return self.opening + re.sub(r"(\W)", r"\\\1", role) + ": "

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of one written turn."""
        m = re.compile(r"((?:[^\\:]|\\.)*): ", re.DOTALL).match(turn, len(self.opening))
        return re.sub(r"\\(.)", r"\1", m[1], flags=re.DOTALL), unescape(turn[m.end() : -len(self.closing)])


def unescape(text: str) -> str:
    """Undo ``Template.escape``: a doubled backslash is one, and a single one is none."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in order within a partition, read as a stream whatever their length."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def formatted(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of all conversations: ``conv_id, turn_no, segment, text, loss, turn_error``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by ``turn``, null first, then by role and text, and
    repeated rows are turns of their own. Null roles and texts count as empty.
    ``turn_no`` counts from 0. ``turn_error`` marks turns whose role may not
    follow the one before; they are written all the same, for the caller to drop.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, number = object(), START, 0
        for batch in batches:
            out = []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conversation != current:
                    current, state, number = conversation, START, 0
                error = role not in template.follows.get(state, ())
                parts = ((template.header(role), False), (template.escape(text), role in template.loss_roles), (template.closing, False))
                out += [(conversation, number, k, part, loss, error) for k, (part, loss) in enumerate(parts)]
                state, number = role, number + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "turn_no", "segment", "text", "loss", "turn_error"]
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    types = [arrow_id, pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]
    return _sorted(rows, "turn", "role", "text").mapInArrow(write, SEGMENTS.format(id=id_type))


def digests(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read the written conversations back and summarise each in one row.

    ``turns_sha256`` covers role, newline, text and newline of each turn as read from
    the transcript, ``loss_sha256`` and ``loss_chars`` all text under the loss mask
    with escapes undone, and ``formatted_chars`` counts the transcript itself.
    ``turn_errors`` counts the turns out of order. Memory holds one turn at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return [current, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars, errors]

        started = False
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "segment", "text", "loss", "turn_error"))
            for conversation, segment, text, loss, error in zip(*columns):
                if not started or conversation != current:
                    if started:
                        done.append(row())
                    started, current = True, conversation
                    turns = loss_chars = chars = errors = 0
                    all_text, loss_text, held = hashlib.sha256(), hashlib.sha256(), []
                held.append(text)
                chars += len(text)
                if loss:
                    plain = unescape(text)
                    loss_chars += len(plain)
                    loss_text.update(plain.encode())
                if segment == 2:
                    role, said = template.read("".join(held))
                    all_text.update(f"{role}\n{said}\n".encode())
                    held = []
                    turns, errors = turns + 1, errors + error
            if done:
                yield table(done)
        if started:
            yield table([row()])

    def table(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    id_type = segments.schema["conv_id"].dataType.simpleString()
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "turn_errors"]
    types = [arrow_id, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, turn_errors long"
    return _sorted(segments, "turn_no", "segment").mapInArrow(read, schema)
