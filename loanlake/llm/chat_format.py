"""Bring conversations of many layouts into one chat template.

Prompt-and-answer tables, instruction tables, message lists and tables with a
row per turn all hold conversations, under different field names.  A layout is
recognised by its fingerprint: a hash of its nested field paths, in any order
and whatever the types.  The fingerprint selects a declarative mapping, which
says where roles and texts lie; adding a layout means adding a mapping.

Formatted conversations mark each turn.  Marks inside roles and texts are
escaped, so text can never pass for a turn, and reading a conversation back
gives every turn exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

TURNS = "array<struct<role string, text string>>"
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start long, end long>>"


@dataclass(frozen=True)
class Layout:
    """Where one layout keeps its turns.

    ``schema`` declares the fields.  ``turns`` lists (role, field names) for
    records that hold a fixed exchange; several fields are joined by an empty
    line, and a turn whose fields are all empty is left out.  ``messages``
    names a list, its role field and its text field.  ``row`` names the
    conversation, order, role and text columns of a table with a row per turn.
    """

    schema: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    row: tuple[str, str, str, str] | None = None

    @property
    def fingerprint(self) -> str:
        return fingerprint(field_paths(StructType.fromDDL(self.schema)))


LAYOUTS = (
    Layout("conv_id long, turn long, role string, text string", row=("conv_id", "turn", "role", "text")),
    Layout("messages array<struct<role string, content string>>", messages=("messages", "role", "content")),
    Layout("conversations array<struct<`from` string, value string>>", messages=("conversations", "from", "value")),
    Layout("prompt string, response string", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt string, completion string", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question string, answer string", turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(
        "instruction string, input string, output string",
        turns=(("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
    Layout(
        "system string, instruction string, input string, output string",
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)

#: Other names of roles in message lists.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all innermost fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def value_paths(value: object, path: str = "") -> set[str]:
    """``field_paths`` of a parsed JSON value."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in value_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in value_paths(v, f"{path}[]")}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def _by_fingerprint(layouts: Sequence[Layout]) -> dict[str, Layout]:
    return {layout.fingerprint: layout for layout in layouts}


def _turns_of(layout: Layout, field) -> Column:
    """The mapping as an expression; ``field`` gives a top-level field."""
    if layout.messages:
        messages, role, text = layout.messages
        renamed = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return F.transform(
            field(messages),
            lambda m: F.struct(F.coalesce(renamed[m[role]], m[role]).alias("role"), m[text].alias("text")),
        ).cast(TURNS)
    turns = [
        F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.nullif(field(n), F.lit("")) for n in names]).alias("text"))
        for role, names in layout.turns
    ]
    return F.filter(F.array(*turns), lambda t: t["text"] != "").cast(TURNS)


def table_turns(table: DataFrame, key: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Canonical turns ``conv_id``, ``turn``, ``role``, ``text`` of a table of any known layout.

    ``key`` names the conversation where the layout does not; it is not part
    of the fingerprint then.  An unknown layout is an error that lists its paths."""
    known = _by_fingerprint(layouts)
    layout = known.get(fingerprint(field_paths(table.schema)))
    if layout and layout.row:
        return table.select(*[F.col(c).alias(n) for c, n in zip(layout.row, ("conv_id", "turn", "role", "text"))])
    paths = field_paths(table.drop(key).schema)
    layout = known.get(fingerprint(paths))
    if layout is None or layout.row:
        raise ValueError(f"no mapping for a table with the fields {sorted(paths)}")
    return table.select(F.col(key).alias("conv_id"), F.posexplode(_turns_of(layout, F.col)).alias("turn", "at")).select(
        "conv_id", F.col("turn").cast("long"), "at.role", "at.text"
    )


def json_turns(records: DataFrame, key: str, column: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Canonical turns of JSON records that may each have another layout.

    Returns ``conv_id``, ``turn``, ``role``, ``text``.  A record that is not
    JSON or has no mapping gives one row with NULL ``turn``, ``role`` and
    ``text``, so nothing disappears unseen."""

    @F.pandas_udf("string")
    def layout_of(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            try:
                return fingerprint(value_paths(json.loads(text))) if text else None
            except ValueError:
                return None

        return texts.map(one)

    turns = F.lit(None).cast(TURNS)
    for known, layout in _by_fingerprint(layouts).items():
        if not layout.row:
            parsed = F.from_json(column, layout.schema)
            turns = F.when(F.col("layout") == known, _turns_of(layout, parsed.getField)).otherwise(turns)
    return (
        records.withColumn("layout", layout_of(column))
        .select(F.col(key).alias("conv_id"), F.posexplode_outer(turns).alias("turn", "at"))
        .select("conv_id", F.col("turn").cast("long"), "at.role", "at.text")
    )


def escape(text: str) -> str:
    """Text without any mark: a backslash splits ``<|``, and backslashes are doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def format_turns(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation in the template, and where its assistant texts lie in it.

    Spans count code points and cover the texts only, not the marks.  NULL
    roles and texts are empty."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(role or '').replace('\n', '\\n')}\n"
        body = escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += head, body, TURN_END, "\n"
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = formatted.split(f"{TURN_END}\n")[:-1]
    return [tuple(map(unescape, t.removeprefix(TURN_START).split("\n", 1))) for t in turns]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` are canonical turns.  They are ordered by ``turn``, NULL first,
    then role and text; repeated rows stay.  A conversation must fit in
    memory, as a training example does."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [format_turns((t["role"], t["text"]) for t in turns) for turns in frame["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"],
                    "formatted": [text for text, _ in made],
                    "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in made],
                }
            )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return turns.groupBy("conv_id").agg(ordered).mapInPandas(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a training job would see: turns and learned text, read from formatted conversations.

    Returns ``conv_id``, ``n_turns``, ``turns_text`` (role, line feed, text,
    line feed per turn), ``loss_text`` and ``formatted_chars``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = [read_turns(text) for text in frame["formatted"]]
            learned = [
                "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                for text, spans in zip(frame["formatted"], frame["loss_spans"])
            ]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"],
                    "n_turns": [len(t) for t in turns],
                    "turns_text": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
                    "loss_text": learned,
                    "formatted_chars": frame["formatted"].str.len(),
                }
            )

    return formatted.mapInPandas(
        run, "conv_id long, n_turns long, turns_text string, loss_text string, formatted_chars long"
    )
