"""Format conversations of typed content parts as training text, and read the text back.

A turn holds parts of the types text, image, audio and document. Texts keep their place; every
other part leaves a placeholder there, such as ``<|image|>``, and an attachment record with its
address and the number of tokens that a model puts in its stead. Turns are written as::

    <|im_start|>role
    content<|im_end|>

Control strings begin with ``<|``. Inside texts and roles a backslash parts the two characters, one more
than was there, so nothing that a user writes can end a turn, and removing one restores the
text. The loss mask covers the content of the assistant's turns and nothing else.

Null texts and roles count as empty, a part of an unknown type as text. Turns come in the order of their number, null
first, ties by role and content; repeated turns stay. An empty table gives no conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment takes: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

_START, _END, _LINE = "<|im_start|>", "<|im_end|>\n", "<|newline|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A text as the ``parts`` of a turn."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("uri"), none.cast("long").alias("units"))
    return F.array(part)


def _visited(parts: Column) -> Column:
    """Content of a turn: texts escaped as one where they meet, so that no control string arises between them."""

    def visit(done: Column, part: Column) -> Column:
        text = F.concat(done["text"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(done["content"], escape(done["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        attached = part["type"].isin(*TOKENS_PER_UNIT)
        pair = lambda content, open_: F.struct(content.alias("content"), open_.alias("text"))
        return F.when(attached, pair(closed, F.lit(""))).otherwise(pair(done["content"], text))

    start = F.struct(F.lit("").alias("content"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda done: F.concat(done["content"], escape(done["text"])))


def _attachment(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, tokens).otherwise(rate)
    tokens = (F.coalesce(part["units"], F.lit(1)) * rate).cast("long")
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss (start and length in characters of each part under the loss mask) and
    attachments (type, uri and tokens, in the order of their placeholders).
    """
    parts = F.coalesce("parts", F.array())
    written = turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_LINE)), F.lit("\n")).alias("head"),
        _visited(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attached"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learnt"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "content")
    size = F.length("head") + F.length("content") + len(_END)
    placed = written.select(
        "*", F.row_number().over(order).alias("n"), (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("before")
    )
    loss = F.struct((F.col("before") + F.length("head")).cast("int").alias("start"), F.length("content").alias("length"))
    turn = F.struct("n", F.concat("head", "content", F.lit(_END)).alias("text"), F.when(F.col("learnt"), loss).alias("loss"), "attached")
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.loss").alias("loss"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: str) -> Column:
    """Roles and contents of a formatted conversation, in order."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.regexp_replace(piece.substr(F.lit(len(_START) + 1), line - len(_START) - 1), r"<\|newline\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(piece.substr(line + 1, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations in ``turns`` (conv_id, turn, role, text), read back from their format."""
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    learnt = F.transform("loss", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["length"])))
    read = made.select("conv_id", "formatted", read_turns("formatted").alias("turns"), F.array_join(learnt, "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
