"""Format conversations for training, and read them back.

A template says, as plain data, how the turns of each role are marked, which
of them a model learns from, and which role may follow which.  Texts can't
forge markup: control strings inside them are broken up by an escape
character that reading removes again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymatch.llm.staging import dealt

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Markup around the turns of each role, and the order of roles.

    ``markup`` holds the opening and closing string of each role's turns; a
    role that isn't listed is written out between ``named``.  ``follows`` is
    the state machine: the roles that may come after each role, None standing
    for the start.  ``last`` lists the roles a conversation may end with, and
    ``learned`` those whose text counts for the loss.
    """

    markup: dict[str, tuple[str, str]]
    follows: dict[str | None, frozenset[str]]
    last: frozenset[str]
    learned: frozenset[str]
    named: tuple[str, str, str] = ("<<TURN>>", "<</TURN>>", "<<END>>")
    controls: tuple[str, ...] = field(default=())

    @cached_property
    def _forged(self) -> re.Pattern:
        marks = [x.strip() for pair in self.markup.values() for x in pair]
        every = sorted({*marks, *self.named, *self.controls} - {""})
        return re.compile(f"{re.escape(ESCAPE)}|(?=(?:{'|'.join(map(re.escape, every))})).", re.DOTALL)

    def escaped(self, text: str) -> str:
        """``text`` with an escape character inside each control string, and each escape character doubled."""
        return self._forged.sub(lambda m: m[0] + ESCAPE, text)

    def plain(self, text: str) -> str:
        """The text that :meth:`escaped` was given."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's segments: opening, text and closing, each with its loss flag."""
        if role in self.markup:
            before, after = self.markup[role]
        else:
            before, after = self.named[0] + self.escaped(role) + self.named[1], self.named[2]
        return [(before, False), (self.escaped(text), role in self.learned), (after, False)]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, (before, after) in self.markup.items():
            if formatted.startswith(before) and formatted.endswith(after) and len(formatted) >= len(before) + len(after):
                return role, self.plain(formatted[len(before) : len(formatted) - len(after)])
        role, text = formatted.removeprefix(self.named[0]).split(self.named[1], 1)
        return self.plain(role), self.plain(text.removesuffix(self.named[2]))


INSTRUCT = Template(
    markup={"system": ("<<SYS>>\n", "\n<</SYS>>\n\n"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")},
    follows={
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    last=frozenset({"assistant"}),
    learned=frozenset({"assistant"}),
)

SEGMENT = pa.struct([("text", pa.string()), ("loss", pa.bool_())])


def format_turns(
    turns: DataFrame,
    template: Template = INSTRUCT,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format every turn, in order: ``conversation``, ``place``, ``segments``, ``allowed`` and ``last``.

    ``place`` counts the turns of a conversation from 0.  ``segments`` are
    texts with loss flags; all segments of a conversation, one after another,
    are its training text.  ``allowed`` is false where the role may not stand
    (on the last turn also where the conversation may not end).  ``last``
    marks the last turn.

    Turns with equal numbers are ordered by role and text, null numbers come
    first, and repeated rows are turns of their own.  Null roles and texts
    count as empty; rows without conversation are one conversation.  Turns are
    streamed in order, so a conversation may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None
        for batch in batches:
            rows: list[dict] = []
            for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conversation", "role", "text")), strict=True):
                role = role or ""
                begins = held is None or held["conversation"] != conversation
                if held is not None:
                    rows.append(_ended(held, template) if begins else held)
                held = {
                    "conversation": conversation,
                    "place": 0 if begins else held["place"] + 1,
                    "segments": [{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")],
                    "allowed": role in template.follows.get(None if begins else held["role"], ()),
                    "last": False,
                    "role": role,
                }
            yield _batch(rows, batch.schema.field("conversation").type)
        if held is not None:
            yield _batch([_ended(held, template)], batch.schema.field("conversation").type)

    named = turns.selectExpr(
        *(f"`{column}` as {name}" for column, name in ((conversation_col, "conversation"), (turn_col, "turn"), (role_col, "role"), (text_col, "text")))
    )
    order = dealt(named, "conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    kind = named.schema["conversation"].dataType.simpleString()
    return order.mapInArrow(run, f"conversation {kind}, place long, segments array<struct<text string, loss boolean>>, allowed boolean, last boolean")


def _ended(turn: dict, template: Template) -> dict:
    return turn | {"last": True, "allowed": turn["allowed"] and turn["role"] in template.last}


def _batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    schema = [("conversation", kind), ("place", pa.int64()), ("segments", pa.list_(SEGMENT)), ("allowed", pa.bool_()), ("last", pa.bool_())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(schema))
