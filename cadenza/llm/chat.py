"""Format conversations of typed content parts into training text with a loss mask.

A message holds parts: texts and attachments (image, audio, document). Visiting them in order
gives one string, in which every attachment is a placeholder, the references of the attachments
in the same order, and the number of tokens that the placeholders stand for once expanded.

Control strings look like ``<|name|>``. In message texts and roles ``<|`` becomes ``<\\|`` (and
``<\\|`` becomes ``<\\\\|``, and so on), so no text can end its turn, and the originals can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 768}
PART = "struct<kind: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A message of one text part; a null text is an empty one."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(part.cast(PART))


def visit_parts(parts: Column) -> Column:
    """``text`` with placeholders, ``attachments`` in the order of those, and their ``tokens``.

    A part of an unknown or null kind is an attachment of that kind without tokens.
    """
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    files = F.filter(parts, lambda p: ~p.kind.eqNullSafe("text"))

    def tokens(p: Column) -> Column:
        size = F.lit(0)
        for kind, each in UNIT_TOKENS.items():
            size = F.when(p.kind == kind, F.lit(each)).otherwise(size)
        return (size * F.coalesce(p.units, F.lit(1))).cast("long")

    placeholder = lambda p: F.concat(F.lit("<|"), escape(F.coalesce(p.kind, F.lit("unknown"))), F.lit("|>"))
    # Neighbouring texts are joined before they are escaped: a control string may begin in one and end in the next.
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))
    whole = F.aggregate(
        parts,
        state(F.lit(""), F.lit("")),
        lambda s, p: F.when(p.kind.eqNullSafe("text"), state(s.done, F.concat(s.text, F.coalesce(p.text, F.lit(""))))).otherwise(
            state(F.concat(s.done, escape(s.text), placeholder(p)), F.lit(""))
        ),
        lambda s: F.concat(s.done, escape(s.text)),
    )
    return F.struct(
        whole.alias("text"),
        F.transform(files, lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), tokens(p).alias("tokens"))).alias(
            "attachments"
        ),
    )


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id, turn, role, parts``).

    ``segments`` is the formatted text, cut where the loss mask changes: an array of
    ``(text, loss)`` whose texts, joined, are the whole. ``loss`` marks the message texts of the
    role ``learn_from``. ``attachments`` lists ``(kind, ref, tokens)`` in the order of the
    placeholders, and ``expanded_tokens`` sums their tokens.

    Turns are ordered by number, null first; equal ones by role and text. A null role or text is
    empty, repeated rows are repeated turns, messages with a null ``conv_id`` form one
    conversation, other columns are ignored, and an empty table gives no rows.
    """
    role = F.regexp_replace(escape(F.col("role")), "\n", LINE)
    turns = messages.select("conv_id", "turn", role.alias("role"), visit_parts(F.col("parts")).alias("body"))
    loss = lambda t: t.role == learn_from
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body"))).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), t.role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t.body.text.alias("text"), loss(t).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    attachments = F.flatten(F.transform("turns", lambda t: t.body.attachments))
    return chats.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a.tokens)
    )


def formatted(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, with the original strings."""
    turns = F.filter(F.split(text, r"<\|im_start\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.regexp_replace(role(t), r"<\|line\|>", "\n")).alias("role"),
            unescape(t.substr(F.length(role(t)) + 2, F.length(t) - F.length(role(t)) - 1 - len(END))).alias("text"),
        ),
    )


def summarise(chats: DataFrame) -> DataFrame:
    """What each formatted conversation reads back as: its turns and the text under the loss mask."""
    read = chats.select("conv_id", "segments", formatted(F.col("segments")).alias("whole")).select(
        "conv_id",
        F.length("whole").cast("long").alias("formatted_chars"),
        read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
