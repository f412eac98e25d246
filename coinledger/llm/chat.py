r"""Chat transcripts as training text, proved readable by parsing them back.

A turn is written as ``[INST] role [/INST]text</s>``. The grammar has no other
form, and no control string may stand inside a role or a text. Every turn is
parsed back by that grammar before it is accepted: first as it is, then with
its control strings escaped, then with the escape character escaped as well,
until the parser returns the same role and text. The last form is always
reversible, so nothing is lost and no text can pose as a turn.

Escapes: ``\e`` for ``</s>``, ``\i`` for ``[INST]``, ``\j`` for ``[/INST]``,
``\\`` for a backslash (only where one would be misread).

Defined cases: null roles and texts are empty; turns are ordered by turn number
(null first), then role and text; repeated rows stay; all turns of a
conversation form one text, so a conversation has to fit into a row. Built-in
column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CODES = ((END, r"\e"), (OPEN, r"\i"), (CLOSE, r"\j"))
_SLASH = "\\"
LEARNED_ROLE = "assistant"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column, level: Column) -> Column:
    """Level 0: unchanged; 1: control strings escaped; 2: backslashes as well."""
    coded = F.when(level >= 2, _replace(text, _SLASH, _SLASH * 2)).otherwise(text)
    for control, code in _CODES:
        coded = _replace(coded, control, code)
    return F.when(level >= 1, coded).otherwise(text)


def unescape(text: Column) -> Column:
    """Undo ``escape``, reading from left to right."""

    def codes(part: Column) -> Column:
        for control, code in _CODES:
            part = _replace(part, code, control)
        return part

    parts = F.transform(F.split(text, r"\\\\"), codes)
    return F.when(F.contains(text, F.lit(_SLASH)), F.array_join(parts, _SLASH)).otherwise(text)


def render_turn(role: Column, text: Column, level: Column) -> Column:
    return F.concat(F.lit(f"{OPEN} "), escape(role, level), F.lit(f" {CLOSE}"), escape(text, level), F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted text, or null where it breaks the grammar."""
    pieces = F.split(formatted, END)  # the last one is what follows the last turn: nothing
    turns = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def bare(part: Column) -> Column:
        return ~(F.contains(part, F.lit(OPEN)) | F.contains(part, F.lit(CLOSE)))

    def turn(piece: Column) -> Column:
        middle = F.position(F.lit(f" {CLOSE}"), piece)
        role = F.substring(piece, F.lit(len(OPEN) + 2), middle - len(OPEN) - 2)
        text = F.substring(piece, middle + len(CLOSE) + 1, F.length(piece))
        fits = F.startswith(piece, F.lit(f"{OPEN} ")) & (middle > len(OPEN) + 1) & bare(role) & bare(text)
        return F.when(fits, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parsed = F.transform(turns, turn)
    whole = (F.element_at(pieces, -1) == "") & ~F.exists(parsed, lambda t: t.isNull())
    return F.when(whole, parsed)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as one text each.

    Returns conv_id, formatted, turns (as parsed back from ``formatted``) and
    loss_spans: start and length, in characters of ``formatted``, of each text
    by the assistant, the part a model learns to write.
    """
    turns = rows.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))

    def same(level: int) -> Column:
        parsed = parse_turns(render_turn(F.col("role"), F.col("text"), F.lit(level)))
        return F.coalesce(parsed == F.array(F.struct("role", "text")), F.lit(False))

    levelled = turns.withColumn("level", F.when(same(0), 0).when(same(1), 1).otherwise(2))
    shown = levelled.select(
        "conv_id",
        F.struct(
            "turn", "role", "text",
            render_turn(F.col("role"), F.col("text"), F.col("level")).alias("shown"),
            F.length(escape(F.col("text"), F.col("level"))).alias("chars"),
        ).alias("t"),
    )
    joined = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))

    def span(state: Column, t: Column) -> Column:
        after = state.at + F.length(t.shown)
        here = F.struct((after - len(END) - t.chars + 1).alias("start"), t.chars.alias("length"))
        learned = F.when(t.role == LEARNED_ROLE, F.array(here)).otherwise(F.slice(F.array(here), 1, 0))
        return F.struct(after.alias("at"), F.concat(state.spans, learned).alias("spans"))

    start = F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans)")
    return joined.select(
        "conv_id",
        F.array_join(F.transform("ts", lambda t: t.shown), "").alias("formatted"),
        F.aggregate("ts", start, span, lambda s: s.spans).alias("loss_spans"),
    ).select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), "loss_spans")


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The assistant's texts under the loss mask, unescaped."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start, s.length)))
