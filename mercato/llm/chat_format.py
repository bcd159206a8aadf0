"""Rendering conversations as training text that reads back exactly.

Each turn is written as ``<s>[INST] role [/INST] text</s>``.  A rendered turn
is read again by the same parser that reads whole conversations; a role or
text that does not come back as it was is escaped, and only then.  The loss
mask is the list of spans that hold assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<s>[INST] ", " [/INST] ", "</s>"
# Escaped content begins with the sign; every control string holds one of the escaped characters.
ESCAPED = "~!"
ESCAPES = (("~", "~0"), ("<", "~1"), ("[", "~2"))
LEARNED_ROLE = "assistant"


def escape(content: Column) -> Column:
    for plain, code in ESCAPES:
        content = F.replace(content, F.lit(plain), F.lit(code))
    return F.concat(F.lit(ESCAPED), content)


def unescape(content: Column) -> Column:
    inner = F.substr(content, F.lit(len(ESCAPED) + 1))
    for plain, code in reversed(ESCAPES):
        inner = F.replace(inner, F.lit(code), F.lit(plain))
    return F.when(F.startswith(content, F.lit(ESCAPED)), inner).otherwise(content)


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, an array of (role, text)."""

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(START) + 1))
        at = F.locate(MIDDLE, body)
        return F.struct(unescape(F.left(body, at - 1)).alias("role"),
                        unescape(F.substr(body, at + len(MIDDLE))).alias("text"))

    pieces = F.split(formatted, END, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def _safe(content: Column, recovered: Column) -> Column:
    return F.when(recovered.eqNullSafe(F.array(F.struct(content.alias("role"), content.alias("text")))), content).otherwise(
        escape(content))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: formatted, and loss_spans, an array of (start, length) in characters from 1.

    ``turns`` has conv_id, turn, role and text.  Rows are ordered by turn,
    null last, ties by role and text; repeated rows stay.  Null roles and
    texts are empty.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Tried as role and text at once, so that neither place can misread the content.
    safe = filled.withColumns({
        f"safe_{c}": _safe(F.col(c), parse(render(F.col(c), F.col(c)))) for c in ("role", "text")})
    pieces = safe.withColumn("piece", render(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    length = F.length("safe_text")
    placed = pieces.select(
        "conv_id", F.row_number().over(order).alias("place"), "piece",
        F.when(F.col("role") == LEARNED_ROLE, F.struct(
            (F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length - len(END) + 1).alias("start"),
            length.cast("long").alias("length"))).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "span"))).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask as it was before formatting, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, span["start"].cast("int"), span["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from the output.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline a
    turn), loss_chars, loss_sha256 and formatted_chars.
    """
    done = format_conversations(turns).select("*", parse(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
