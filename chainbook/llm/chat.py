"""Training text from conversations, with relational operations only.

A template marks messages and turns.  Control strings inside texts are escaped
reversibly, so the formatted text can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``: each run of backslashes in ``<...|`` gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for every conversation in ``turns``.

    Turns are sorted by ``turn``, then role and text.  Adjacent turns of one role
    share a message, where ``<|im_next|>`` divides them.  ``loss_spans`` lists start
    and length, in characters, of each text of ``learned_role``.  NULL roles and texts
    count as empty, rows with a NULL ``turn`` come first and NULL ``conv_id`` is a
    conversation of its own.  Repeated rows are turns like any other; other columns
    are ignored.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    message = "struct<role: string, texts: array<string>>"

    def join_turn(messages: Column, turn: Column) -> Column:
        last = F.get(messages, F.size(messages) - 1)
        longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        own = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(
            last["role"] == turn["role"], F.concat(F.slice(messages, F.lit(1), F.size(messages) - 1), F.array(longer))
        ).otherwise(F.concat(messages, F.array(own)))

    merged = sorted_turns.select("conv_id", F.aggregate("turns", F.array().cast(f"array<{message}>"), join_turn).alias("messages"))

    def head(message: Column) -> Column:
        return F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))

    def body(message: Column) -> Column:
        return F.concat(head(message), F.array_join(message["texts"], TURN), F.lit(END), F.lit("\n"))

    def add_spans(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(head(message))

        def add_text(state: Column, text: Column) -> Column:
            span = F.struct(state["at"].alias("start"), F.length(text).alias("length"))
            return F.struct(
                (state["at"] + F.length(text) + len(TURN)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")
            )

        learned = F.aggregate(message["texts"], F.struct(begin.alias("at"), state["spans"].alias("spans")), add_text)["spans"]
        return F.struct(
            (state["at"] + F.length(body(message))).alias("at"),
            F.when(message["role"] == learned_role, learned).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return merged.select(
        "conv_id",
        F.array_join(F.transform("messages", body), "").alias("formatted"),
        F.aggregate("messages", nothing, add_spans)["spans"].alias("loss_spans"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns read back from a formatted conversation."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda message: message != "")

    def turns(message: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substr(message, F.lit(len(START) + 1)), "\n", 1))
        texts = F.substr(message, F.instr(message, "\n") + 1)
        return F.transform(
            F.split(texts, r"<\|im_next\|>", -1), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(messages, turns))
