"""Chat transcripts as training text, with a grammar that reads them back.

A turn is <|im_start|>role, a line break, the text and <|im_end|>, a line break; neither
role nor text may hold <|im_start|> or <|im_end|>, which a tokenizer would take for marks
of a turn.  Each turn is rendered and parsed again; if the grammar rejects it or what comes
back differs from the source, its "<|" is escaped with a backslash and the turn is rendered
anew.  Everything runs as column expressions.

The loss mask covers the texts of assistant turns: where to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _escape(text: Column) -> Column:
    """Put one more backslash into every "<|", "<\\|", ...: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")),
                     F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")),
                     F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted chat: array<struct<role, text>>, null for one with a mark inside."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2)
        inside = F.substr(turn, F.lit(len(START) + 1))
        marked = F.contains(inside, F.lit(START)) | F.contains(inside, F.lit(END.strip()))
        return F.when(~marked, F.struct(_unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                                        _unescape(text).alias("text")))

    return F.transform(F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))), read)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans.

    *turns* has conv_id, turn, role and text; turns of equal number are ordered by
    role and text, and a null role or text is an empty one.  loss_spans holds the
    start (from 1) and length, in characters, of each assistant text in *formatted*.
    """
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    recovered = parse_chat(_render(F.col("role"), F.col("text")))
    identical = recovered == F.array(F.struct("role", "text"))
    settled = plain.select(
        "conv_id", "turn", "role", "text",
        F.when(identical, F.col("role")).otherwise(_escape_role(F.col("role"))).alias("shown_role"),
        F.when(identical, F.col("text")).otherwise(_escape(F.col("text"))).alias("shown"))
    piece = _render(F.col("shown_role"), F.col("shown"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = settled.select(
        "conv_id", "role", piece.alias("piece"), F.length("shown").cast("long").alias("length"),
        F.row_number().over(in_order).alias("n"), F.sum(F.length(piece)).over(so_far).alias("end"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("n", "piece", "role", "length", "end"))).alias("turns"))
    assistant = F.filter("turns", lambda t: t["role"] == "assistant")
    return chats.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(assistant, lambda t: F.struct(
            (t["end"] - len(END) - t["length"] + 1).alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescape(
        F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with figures read back from its formatted text."""
    chats = format_chats(turns).withColumn("turns", parse_chat(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
