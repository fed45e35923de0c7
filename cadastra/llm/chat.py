"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only that reply is trained on.  A conversation that does
not end with a reply gets one more example without a target, so that the
examples hold every turn and the conversation can be restored from them.

A turn is written ``<s>role[INST] text</s>``.  These marks are escaped inside
roles and texts, so no text can end its own turn or open another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TEXT_START, TURN_END = "<s>", "[INST] ", "</s>"
# Strings that mark turns here or in common chat templates; none holds a backslash.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    r"""Double every backslash, then put one behind the first character of each control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL_STRINGS:
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def expand_replies(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", target_role: str = "assistant",
) -> DataFrame:
    """One row per reply: ``conversation, example, formatted, target_start, target_end``.

    ``formatted`` holds the turns up to and including the reply.  The trained
    characters are ``[target_start, target_end)`` in code points; both are
    NULL in the closing example of a conversation that ends without a reply.

    Turns are ordered by number, unnumbered ones last, ties by role and text;
    repeated rows are turns of their own.  NULL roles and texts count as
    empty.  Other columns are ignored, and an empty table gives no rows.  A
    conversation travels as one row, as each of its examples must.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).isNull().alias("last"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(TEXT_START)))
    bodies = F.transform("turns", lambda t: escape(t["text"]))
    marked = whole.select("conversation", "turns", heads.alias("heads"), bodies.alias("bodies"))
    # One row per example first; its text is built afterwards, one example at a time.
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.get("turns", i - 1)["role"] == target_role) | (i == F.size("turns")),
    )
    examples = marked.select(
        "conversation",
        F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(TURN_END))).alias("parts"),
        F.transform("turns", lambda t: t["role"] == target_role).alias("targets"),
        F.transform("bodies", F.length).alias("lengths"),
        F.explode(ends).alias("example"),
    )
    built = examples.select(
        "conversation",
        "example",
        F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("formatted"),
        F.get("targets", F.col("example") - 1).alias("is_reply"),
        F.get("lengths", F.col("example") - 1).alias("length"),
    )
    end = F.when(F.col("is_reply"), F.length("formatted") - len(TURN_END))
    return built.select(
        F.col("conversation").alias(conversation), "example", "formatted",
        (end - F.col("length")).alias("target_start"), end.alias("target_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of ``(role, text)``."""
    def turn(part: Column) -> Column:
        at = F.instr(part, TEXT_START)
        return F.struct(
            unescape(F.substr(part, F.lit(len(TURN_START) + 1), at - 1 - len(TURN_START))).alias("role"),
            unescape(F.substr(part, at + len(TEXT_START))).alias("text"),
        )

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Restore every conversation from its examples and digest what was found.

    Per conversation: turns and their SHA-256 (role, line feed, text, line
    feed for each), characters under the loss mask and their SHA-256, and the
    characters of all its examples.
    """
    examples = expand_replies(turns)
    target = F.substr("formatted", F.col("target_start") + 1, F.col("target_end") - F.col("target_start"))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", F.coalesce(unescape(target), F.lit("")).alias("text")))).alias("replies"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    read = per_conversation.select(
        "conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
