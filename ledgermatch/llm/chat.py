"""Formatting conversations of typed content parts as training text.

A turn's content is a list of parts: text, image, audio or document. Text is
written as it is, with control strings escaped; every other part becomes a
placeholder, and its reference and token count are recorded in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import map_rows

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document")}

PART = "struct<type: string, text: string, ref: string, tokens: long>"
FORMATTED = ("conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, "
             "attachments array<struct<type: string, ref: string, tokens: long, at: long>>, "
             "attachment_tokens long")


def escape(text: str) -> str:
    """Write `<|` as `<\\|`, and one backslash more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


class Writer:
    """Visits the parts of a conversation and writes them one after another."""

    def __init__(self, trained_role: str):
        self.trained_role = trained_role
        self.out: list[str] = []
        self.at = 0
        self.spans: list[tuple[int, int]] = []
        self.attachments: list[tuple] = []
        self.open_end = ""  # `<` and what backslashes follow it, if the last text ends so

    def write(self, text: str) -> None:
        self.out.append(text)
        self.at += len(text)

    def turn(self, role: str, parts: list) -> None:
        self.write(START + escape(role) + MIDDLE)
        self.open_end = ""
        for part in parts:
            visit = getattr(self, f"visit_{part['type'] or 'text'}", None)
            if visit is None:
                raise ValueError(f"unknown content part: {part['type']}")
            visit(part, role)
        self.write(END)

    def visit_text(self, part, role: str) -> None:
        # Texts that follow each other are escaped as one, so that no control
        # string begins in one and ends in the next.
        begin, text = self.at, self.open_end + (part["text"] or "")
        self.write(escape(text)[len(self.open_end):])
        before = text.rstrip("\\")
        self.open_end = text[len(before) - 1:] if before.endswith("<") else ""
        if role == self.trained_role and self.at > begin:
            if self.spans and self.spans[-1][1] == begin:
                begin = self.spans.pop()[0]
            self.spans.append((begin, self.at))

    def _attach(self, part, role: str) -> None:
        self.attachments.append((part["type"], part["ref"], part["tokens"] or 0, self.at))
        self.write(PLACEHOLDERS[part["type"]])
        self.open_end = ""

    visit_image = visit_audio = visit_document = _attach


def text_parts(text: Column) -> Column:
    """The content of a turn that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens"))).cast(f"array<{PART}>")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One text for each conversation of `turns` (conv_id, turn, role, parts).

    Turns are in the order of `turn`, nulls first; equal turns in the order of
    role and content, and repeated rows stay. A null role is empty, a null
    content has no parts, a null text is empty, and rows without conv_id are one
    conversation. An unknown part type is an error. `loss_spans` are the places
    (in characters) of the trained role's texts; `attachments` lists the other
    parts with their references, token counts and places.

    Turns are sorted by Spark and formatted as they pass, so no conversation
    is gathered before its text is written.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, writer = None, None
        for conv_id, role, parts in rows:
            if writer is None or conv_id != current:
                if writer is not None:
                    yield finished(current, writer)
                current, writer = conv_id, Writer(trained_role)
            writer.turn(role or "", parts or [])
        if writer is not None:
            yield finished(current, writer)

    def finished(conv_id, writer: Writer) -> tuple:
        return (conv_id, "".join(writer.out),
                [dict(zip(("start", "end"), span)) for span in writer.spans],
                [dict(zip(("type", "ref", "tokens", "at"), a)) for a in writer.attachments],
                sum(a[2] for a in writer.attachments))

    ordered = (turns.select("conv_id", "turn", "role", "parts").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "parts"))
    return map_rows(ordered.select("conv_id", "role", "parts"), run, FORMATTED, rows=1_000)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back; placeholders stay in the texts."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(END).partition(MIDDLE)
        turns.append((unescape(role), unescape(text)))
    return turns


def masked_text(formatted: str, spans) -> str:
    """The text that loss is taken on, without escapes."""
    return "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans or [])


def digests(formatted: str, spans) -> tuple[int, str, int, str]:
    """Read back from a formatted conversation: the number of turns, a digest
    of their roles and texts, and length and digest of the text under the loss
    mask."""
    turns, loss = parse(formatted), masked_text(formatted, spans)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (len(turns), hashlib.sha256(said.encode()).hexdigest(),
            len(loss), hashlib.sha256(loss.encode()).hexdigest())


def summarise(turns: DataFrame) -> DataFrame:
    """Formats conversations of one text for each turn (conv_id, turn, role,
    text) and reads them back: one row of digests for each conversation."""
    parts = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, formatted, spans, attachments, tokens in rows:
            yield conv_id, *digests(formatted, spans), len(formatted), len(attachments), tokens

    return map_rows(format_conversations(parts), read, (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_attachments long, attachment_tokens long"))
