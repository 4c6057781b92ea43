"""Chat formatting of conversations whose turns hold typed content parts.

Every part of a turn is visited in order: text stays text, an image, audio clip or attached
document becomes a placeholder, its reference goes to the conversation's list of
attachments, and the placeholder stands for as many tokens as the part expands to. Turns are
joined to one string per conversation with markers; the same character sequences inside texts
are escaped reversibly, so that a text can never end its turn or start another.

All of it is column expressions and one grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers are "<|name|>". In texts, "<|" is written "<\|"; a "<" with any number of backslashes
# before the bar gets one more, so that removing one restores every text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Tokens that a part of each type takes unless it says otherwise.
PART_TOKENS = {"image": 256, "audio": 128, "document": 1024}

PART = "struct<type:string,text:string,ref:string,n_tokens:int>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's content that is one text (null: empty)."""
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"),
        F.lit(None).alias("n_tokens"),
    )
    return F.array(part).cast(f"array<{PART}>")


def format_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    parts_col: str = "parts", loss_role: str = "assistant",
) -> DataFrame:
    """One row per conversation from rows of turns with an array of typed parts.

    Returns the conversation's id, `formatted` (the string), `n_turns`, `loss` (per turn that
    is trained on: number of the turn, and where in the turn's string its text starts and how
    long it is, in characters), `attachments` (type, reference and expanded tokens in
    placeholder order) and `attachment_tokens`.

    Turns are ordered by number (nulls first), then role, then content. Repeated turns stay.
    A null role is an empty one; null parts or an unknown part type give an empty text. Rows
    with a null conversation id are left out.
    """
    default = F.create_map(*[F.lit(x) for kind in PART_TOKENS.items() for x in kind])
    is_media = lambda p: F.coalesce(p["type"].isin(*PART_TOKENS), F.lit(False))
    visited = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>")).alias("parts"),
        ).alias("t"),
    ).where("conversation is not null")
    grouped = visited.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    media = F.filter(F.flatten(F.col("turns.parts")), is_media)
    grouped = grouped.withColumn(
        "attachments",
        F.transform(
            media,
            lambda p: F.struct(
                p["type"].alias("type"), p["ref"].alias("ref"),
                F.coalesce(p["n_tokens"], default[p["type"]]).alias("n_tokens"),
            ),
        ),
    )

    def content(parts: Column) -> Column:
        return F.array_join(
            F.transform(
                parts,
                lambda p: F.when(is_media(p), F.concat(F.lit("<|"), p["type"], F.lit("|>"))).otherwise(
                    F.when(p["type"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(F.lit(""))
                ),
            ),
            "",
        )

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), content(t["parts"]).alias("body"),
            (t["role"] == loss_role).alias("trained"),
        ),
    )
    built = grouped.select("conversation", "attachments", pieces.alias("pieces"))
    spans = F.transform(
        "pieces",
        lambda p, i: F.struct(
            i.alias("turn"), F.length(p["head"]).alias("start"), F.length(p["body"]).alias("length"), p["trained"].alias("on")
        ),
    )
    return built.select(
        F.col("conversation").alias(conversation_col),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.size("pieces").cast("long").alias("n_turns"),
        F.transform(
            F.filter(spans, lambda s: s["on"]), lambda s: F.struct(s["turn"], s["start"], s["length"])
        ).alias("loss"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]).alias("attachment_tokens"),
    )


def turn_strings(formatted: Column) -> Column:
    """The turns of a formatted conversation, each without its end marker."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def parsed_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from the formatted string."""
    role = lambda s: F.substring_index(s, TEXT, 1)
    return F.transform(
        turn_strings(formatted),
        lambda s: F.struct(
            unescaped(F.substr(role(s), F.lit(len(TURN) + 1))).alias("role"),
            unescaped(F.substr(s, F.length(role(s)) + len(TEXT) + 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    turns = turn_strings(formatted)
    return F.array_join(
        F.transform(loss, lambda s: unescaped(F.substr(turns[s["turn"]], s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """What a formatted conversation holds, as digests for comparison with its source: number
    of turns, SHA-256 of all roles and texts, and length and SHA-256 of the text trained on."""
    read = formatted.select(
        conversation_col, "formatted", parsed_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("trained"),
    )
    line = F.lit("\n")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        conversation_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
