"""Chat formatting of turns that mix text, images, audio and documents.

Each turn's content is a list of typed parts. A visitor flattens the parts in
order: text is escaped, anything else becomes a placeholder whose attachment is
recorded with the number of tokens it expands to. Turns are written one row
each, so that a conversation of any length never has to fit one row.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptrace.llm.tables import arrow_rows

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<kind: string, uri: string, at: int, n_tokens: int>"
PART_FIELDS = ("kind", "text", "uri", "width", "height", "seconds", "pages")

# All control strings start with "<|". In texts a backslash keeps the two apart, and one more is added where some stand already.
OPEN, CLOSE = "<|{}|>", "<|end|>"
BARE, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|([^|]*)\|>(.*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return BARE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn; ``text`` and ``attachments`` hold the result."""

    patch = 28  # pixels along an image patch, one token each
    audio_rate = 25  # tokens a second
    page_tokens = 1024

    def __init__(self) -> None:
        self._pieces: list[str] = []
        self._chars = 0
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def _add(self, piece: str) -> None:
        self._pieces.append(piece)
        self._chars += len(piece)

    def _attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "at": self._chars, "n_tokens": n_tokens})
        self._add(f"<|{part['kind']}|>")


def text_parts(text: str = "text") -> Column:
    """The content of a turn that holds only text."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *empty))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each row of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, turn, ``formatted`` (a conversation's text is that of its
    turns in order), ``attachments`` (kind, uri, place in the turn's content,
    tokens) and ``attached_tokens``. A null role is empty, null parts are none;
    repeated rows are formatted each. A part of unknown kind is an error.
    """
    attachment = pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("n_tokens", pa.int32())]))
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("attachments", attachment), ("attached_tokens", pa.int64())])

    def one(conv_id: int, turn: int, role: str | None, parts: list[dict] | None) -> tuple:
        visitor = PartVisitor()
        for part in parts or []:
            visitor.visit(part)
        mark = OPEN.format((role or "").replace("\\", "\\\\").replace("|", "\\/"))
        return conv_id, turn, mark + visitor.text + CLOSE, visitor.attachments, sum(a["n_tokens"] for a in visitor.attachments)

    def form(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        return arrow_rows((one(*row) for row in rows), schema)

    typed = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(f"array<{PART}>"))
    return typed.mapInArrow(form, f"conv_id long, turn long, formatted string, attachments array<{ATTACHMENT}>, attached_tokens long")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders of attachments stay in the content."""
    role, content = TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "/" else m[1], role), unescape(content)


def conversation_digests(formatted: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role and text, a line feed after
    each), loss_chars and loss_sha256 (of the text of ``loss_role``, where the
    loss applies) and formatted_chars. Turns count in order, rows that share a
    turn by their text. The turns of a conversation stream through one task,
    as a digest needs them in order, and only one batch is held at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, begun = None, False
            n = loss_chars = chars = 0
            turns = loss = hashlib.sha256()
            for conv_id, text in chain.from_iterable(zip(b.column("conv_id").to_pylist(), b.column("formatted").to_pylist(), strict=True) for b in batches):
                if not begun or conv_id != current:
                    if begun:
                        yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                    current, begun, n, loss_chars, chars = conv_id, True, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, content = read_turn(text)
                turns.update(f"{role}\n{content}\n".encode())
                if role == loss_role:
                    loss.update(content.encode())
                    loss_chars += len(content)
                n += 1
                chars += len(text)
            if begun:
                yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return arrow_rows(rows(), schema)

    ordered = formatted.select("conv_id", "turn", "formatted").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
