r"""Training examples from conversations: one per assistant reply, with all earlier turns as context.

An example is text made of turns, ``<turn>role``, a line break, the turn's text and ``</turn>``, and
the span of it that is trained on. A text that holds one of these marks gets a backslash behind the
mark's ``<``, which reading removes again, so no text can pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escaped(text: Column) -> Column:
    """Text that cannot be taken for a mark."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def chat_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One example per assistant turn: its number, ``formatted`` text and the span of the reply in it.

    ``target_start`` (from 0) and ``target_chars`` count code points; only that span is trained on. Turns
    after the last reply make one more example, with an empty span, so no turn is lost. ``last`` marks
    the example that holds the whole conversation. Turns go by number (null first), then role and text; a null role
    or text is empty, and repeated rows are repeated turns. Other columns are not read.
    """
    own_role, own_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    start = F.concat(F.lit(OPEN), F.url_encode(own_role), F.lit("\n"))
    piece = F.struct(
        F.col(turn).alias("turn"),
        own_role.alias("role"),
        F.concat(start, escaped(own_text), F.lit(CLOSE)).alias("piece"),
        F.length(start).alias("head"),
    )
    talks = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    places = talks.select(conversation, "turns", F.posexplode("turns").alias("at", "own"))
    is_reply, is_last = F.col("own.role") == "assistant", F.col("at") == F.size("turns") - 1
    before = F.array_join(F.slice("turns.piece", F.lit(1), F.col("at")), "")
    reply_chars = F.length("own.piece") - F.col("own.head") - len(CLOSE)
    return places.where(is_reply | is_last).select(
        conversation,
        F.col("at").alias("example"),
        F.concat(before, F.col("own.piece")).alias("formatted"),
        (F.length(before) + F.col("own.head")).alias("target_start"),
        F.when(is_reply, reply_chars).otherwise(0).alias("target_chars"),
        is_last.alias("last"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text, in order."""
    pieces = F.split(formatted, CLOSE)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(OPEN) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            F.url_decode(role).alias("role"), unescaped(F.substr(body, F.length(role) + 2)).alias("text")
        )

    return F.transform(pieces, turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say when read back: turns and trained text, as lengths and hashes."""
    target = unescaped(F.substr("formatted", F.col("target_start") + 1, F.col("target_chars")))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        conversation,
        F.struct("example", target.alias("text")).alias("target"),
        F.length("formatted").alias("chars"),
        F.when(F.col("last"), lines).alias("lines"),
    )
    whole = read.groupBy(conversation).agg(
        F.first("lines", ignorenulls=True).alias("lines"),
        F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        conversation,
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
