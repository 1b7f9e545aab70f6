"""Formatting conversations of typed content parts into one training text each.

A message holds a list of parts: text, or an attachment (image, audio, document). The parts
of a turn are flattened in order; a text is written with its control strings escaped, an
attachment becomes a placeholder and is recorded with its reference and the number of tokens
that the placeholder stands for. Each turn is written as

    <|im_start|>role<|im_sep|>content<|im_end|>

Escaping puts one backslash between ``<`` (and any backslashes after it) and ``|``, so no
text or role can form a control string, and removing one backslash restores it exactly.
The loss mask marks the content of assistant turns as (start, length) in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART = "struct<kind:string,text:string,ref:string,units:int>"

# Tokens that one unit of an attachment expands to: image tile, second of audio, page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A content list of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def visit(done: Column, part: Column) -> Column:
    """Add one part to what is written: a placeholder for an attachment, else its text.

    Neighbouring texts are joined and wait in ``open`` until an attachment or the end, so that
    no control string can hide in the seam between two of them when they are escaped.
    """
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    attached = _is_attachment(part)
    text = F.coalesce(part["text"], F.lit(""))
    return F.struct(
        F.when(attached, F.concat(done["written"], escape(done["open"]), placeholder)).otherwise(done["written"])
        .alias("written"),
        F.when(attached, F.lit("")).otherwise(F.concat(done["open"], text)).alias("open"))


def flattened(parts: Column) -> Column:
    """The content of a turn: all parts in order, texts escaped."""
    nothing = F.struct(F.lit("").alias("written"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, visit, lambda done: F.concat(done["written"], escape(done["open"])))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; unknown units count as one."""
    per_unit = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["kind"] == kind, tokens).otherwise(per_unit)
    return F.coalesce(part["units"], F.lit(1)) * per_unit


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from (conv_id, turn, role, parts) messages.

    Returns conv_id, formatted, loss_mask (array of start and length) and attachments (array
    of ref, kind and tokens, in placeholder order). Messages are ordered by turn, null first;
    equal turns by role and content, so repeated rows stay and reruns agree. Null roles,
    texts and part lists count as empty; parts of an unknown kind are read as text. An empty
    table gives an empty table.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        flattened(parts).alias("content"),
        F.transform(F.filter(parts, _is_attachment), lambda p: F.struct(
            p["ref"].alias("ref"), p["kind"].alias("kind"),
            expanded_tokens(p).alias("tokens"))).alias("attachments"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", "content", "attachments", F.length(head).alias("before"),
        F.length("content").alias("length"),
        F.concat(head, "content", F.lit(END)).alias("written")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def place(done: Column, t: Column) -> Column:
        span = F.struct((done["at"] + t["before"]).alias("start"), t["length"].alias("length"))
        return F.struct(
            (done["at"] + t["before"] + t["length"] + len(END)).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return whole.select(
        "conv_id", F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.aggregate("turns", nothing, place, lambda done: done["spans"]).alias("loss_mask"),
        F.flatten(F.col("turns.attachments")).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns written in a formatted conversation."""
    written = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(written, lambda t: F.struct(
        unescape(F.substring_index(t, SEP, 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)<\|im_sep\|>(.*)<\|im_end\|>$", 1)).alias("text")))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """The unescaped text under the loss mask, nothing between its spans."""
    return F.array_join(F.transform(loss_mask, lambda span: unescape(
        F.substr(formatted, span["start"] + 1, span["length"]))), "")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests read back from what was written."""
    turns = read_turns(F.col("formatted"))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read_loss_text(F.col("formatted"), F.col("loss_mask"))
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"))
