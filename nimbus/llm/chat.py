"""Chat formatting for tables of any known conversation layout.

Conversation data comes as message lists, prompt/completion pairs or
instruction records, often mixed in one table whose columns are filled row by
row. For every row the paths of its filled fields are hashed to a fingerprint,
and the fingerprint selects the declarative mapping that turns the row into
canonical turns ``(role, text)``. Turns are then written in one template::

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>

Inside roles and texts a backslash keeps the template's own marks from being
taken for marks: ``\\`` becomes ``\\\\``, ``##`` becomes ``#\\#``, ``</turn>``
becomes ``<\\/turn>``, and in roles ``:`` becomes ``\\:``. Dropping each escaping
backslash restores the original, so formatted text can be read back exactly.

The result keeps the template in ``segments``, each with a flag that says
whether a model is trained on it; only texts of assistant turns are. The
segments joined are the formatted text.

Defined results for odd rows: NULL roles and texts count as empty, rows with no
filled field give no turns and an empty text, a row of unknown layout gives
NULL turns, repeated rows are formatted alike, an empty table gives an empty
result. Input columns named like output columns are replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

HEAD, MIDDLE, END = "### ", ": ", "</turn>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Fields that a layout always and sometimes fills, and how they become turns.

    ``turns`` gets the names of the fields that the table has.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[set[str]], Column]


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _messages(column: str, role: str, text: str) -> Layout:
    turns = lambda _: F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    return Layout((f"{column}[].{role}", f"{column}[].{text}"), (), turns)


def _exchange(asked: str, answered: str, context: str | None = None) -> Layout:
    def turns(there: set[str]) -> Column:
        question = F.concat_ws("\n\n", *(c for c in (asked, context) if c in there))
        return F.array(_turn("user", question), _turn("assistant", F.col(answered)))

    return Layout((asked, answered), (context,) if context else (), turns)


LAYOUTS = (
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _exchange("prompt", "completion"),
    _exchange("prompt", "response"),
    _exchange("question", "answer"),
    _exchange("instruction", "output", "input"),
    _exchange("instruction", "response", "input"),
)


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Leaf field paths of a schema; ``[]`` marks the elements of an array."""
    if isinstance(schema, StructType):
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def to_turns(rows: DataFrame) -> DataFrame:
    """Add ``turns``, the canonical form of each row's conversation."""
    known = {p for layout in LAYOUTS for p in layout.required + layout.optional}
    there = known & set(field_paths(rows.schema))
    # Per row, the same hash as fingerprint() over the known fields it fills.
    filled = [F.when(F.col(re.split(r"[\[.]", p)[0]).isNotNull(), F.lit(p)) for p in sorted(there)]
    found = F.sha2(F.concat_ws("\n", F.lit(None).cast("string"), *filled), 256)
    turns = F.when(F.col("_print") == fingerprint(()), F.array().cast(TURNS))
    for layout in LAYOUTS:
        if there.issuperset(layout.required):
            extras = [p for p in layout.optional if p in there]
            for n in range(len(extras) + 1):
                for extra in combinations(extras, n):
                    same = F.col("_print") == fingerprint(layout.required + extra)
                    turns = turns.when(same, layout.turns(there).cast(TURNS))
    return rows.withColumn("_print", found).withColumn("turns", turns).drop("_print")


def _escape(text: Column) -> Column:
    for mark, safe in (("\\", "\\\\"), ("##", "#\\#"), (END, "<\\/turn>")):
        text = F.replace(text, F.lit(mark), F.lit(safe))
    return text


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(rows: DataFrame) -> DataFrame:
    """Add ``segments``, the template text of ``turns`` cut where the loss mask changes."""

    def written(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(HEAD), F.replace(_escape(role), F.lit(":"), F.lit("\\:")), F.lit(MIDDLE))
        return F.array(
            piece(head, F.lit(False)), piece(_escape(text), role == "assistant"), piece(F.lit(END + "\n"), F.lit(False))
        )

    return rows.withColumn("segments", F.flatten(F.transform("turns", written)))


def formatted(segments: Column) -> Column:
    """The whole template text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Turns read back from template text; the inverse of the formatting."""

    def turn(part: Column) -> Column:
        # A role ends at the first colon that no backslash escapes.
        # Matching never goes back, so that a long role takes no stack.
        until_text = r"(?s)^\n?### ((?:[^\\:]|\\.)*+): "
        head, role = F.regexp_extract(part, until_text, 0), F.regexp_extract(part, until_text, 1)
        return F.struct(
            _unescape(role).alias("role"), _unescape(F.substr(part, F.length(head) + 1)).alias("text")
        )

    parts = F.split(text, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def gather_messages(turn_rows: DataFrame) -> DataFrame:
    """One row per conversation with its ``messages``, from one row per turn.

    Rows of one turn number keep the order of their role and text. NULL turn
    numbers come first; rows without a conversation id form one conversation.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return turn_rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def formatted_digests(turn_rows: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text says when read back."""
    segments = format_turns(to_turns(gather_messages(turn_rows))).select("conv_id", "segments")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        segments.select("conv_id", formatted(F.col("segments")).alias("text"), F.array_join(trained, "").alias("loss"))
        .withColumn("turns", read_turns(F.col("text")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
        )
    )
