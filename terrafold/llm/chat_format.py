"""Write conversations as training text with control strings, and read them back.

``[INST]`` opens a user's turn, ``[/INST]`` the assistant's, ``<<name>>`` that of any
other role, and ``</s>`` ends each answer. A parser that knows only these strings
reads the text again. If it doesn't find the same turns, some text holds what
looks like a control string; such spots get a backslash, which reading removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = {"user": "[INST]", "assistant": "[/INST]"}
ANSWER_END = "</s>"
_ROLE = r"<[A-Za-z0-9%+*._-]*>>"
CONTROL = rf"\[/?INST\]|</s>|<{_ROLE}"


def _apart(backslash: str) -> str:
    """The first character of a control string, then backslashes that set it apart from one."""
    return rf"([\[<]){backslash}(\\*)(?=/?INST\]|/s>|{_ROLE})"


def escaped(text: Column) -> Column:
    """Put a backslash into each control string, and one more into what looks escaped already."""
    return F.regexp_replace(text, _apart(""), r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _apart(r"\\"), "$1$2")


def _opening(role: Column) -> Column:
    named = F.concat(F.lit("<<"), F.url_encode(role), F.lit(">>"))
    for name, mark in OPENING.items():
        named = F.when(role == name, F.lit(mark)).otherwise(named)
    return named


def _pieces(turns: Column) -> Column:
    """Turns as pieces of text that follow each other, the assistant's words marked as ``trained``."""
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    no = F.lit(False)

    def one(turn: Column) -> Column:
        answer = turn["role"] == "assistant"
        begun = F.array(piece(_opening(turn["role"]), no), piece(turn["text"], answer))
        return F.when(answer, F.concat(begun, F.array(piece(F.lit(ANSWER_END), no)))).otherwise(begun)

    return F.flatten(F.transform(turns, one))


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def parsed_turns(text: Column) -> Column:
    """The turns that a formatted text holds: ``array<struct<role, text>>``.

    Text where the grammar has none, after the end of an answer, comes as a turn without a role.
    """
    marks = F.regexp_extract_all(text, F.lit(CONTROL), F.lit(0))
    texts = F.slice(F.split(text, CONTROL, -1), 2, F.size(marks))

    def turn(mark: Column, own: Column) -> Column:
        role = F.when(mark != ANSWER_END, F.url_decode(F.regexp_replace(mark, "^<<|>>$", "")))
        for name, opening in OPENING.items():
            role = F.when(mark == opening, F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), unescaped(own).alias("text"))

    return F.filter(F.zip_with(marks, texts, turn), lambda t: t["role"].isNotNull() | (t["text"] != ""))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, text, pieces``.

    ``pieces`` (``text, trained``) make up ``text``; ``trained`` ones are what a
    model learns to say. Turns follow ``turn``; equal ones follow role and text, so
    repeated rows are turns of their own. A null text or role is empty, a null
    ``turn`` comes first, rows without ``conv_id`` are one conversation. Other
    columns are ignored.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = conversations.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    turns = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = turns.withColumn("pieces", _pieces(F.col("turns"))).withColumn("text", _joined(F.col("pieces")))
    same = plain.withColumn("same", parsed_turns(F.col("text")) == F.col("turns"))
    # escaping changes nothing but such spots, and no escaped text holds a control string, so once is enough
    apart = _pieces(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text"))))
    pieces = same.select("conv_id", F.when(F.col("same"), F.col("pieces")).otherwise(apart).alias("pieces"))
    return pieces.select("conv_id", _joined(F.col("pieces")).alias("text"), "pieces")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` all trained text, without what keeps control strings apart.
    """
    turns = F.transform(parsed_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("pieces", lambda piece: piece["trained"]), lambda piece: unescaped(piece["text"]))
    read = formatted.select("conv_id", "text", turns.alias("turns"), F.array_join(trained, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
