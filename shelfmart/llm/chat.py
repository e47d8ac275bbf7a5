"""Conversations as training text, with placeholders for what is not text.

A turn's content is a list of typed parts. Text parts are copied with control strings escaped;
an image, audio or document part becomes a placeholder, and its reference and the number of
tokens it will expand to are recorded in order. The result is one text per conversation with
the spans that the loss covers, and it can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: A line break inside a role, which otherwise ends at the first one.
_ROLE_BREAK = "<|br|>"
#: Tokens that one unit of a part expands to: an image tile, an audio second, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<kind: string, text: string, ref: string, units: long>>"


def escape(text: Column) -> Column:
    r"""The text with one ``\`` more inside each ``<|``, ``<\|``, and so on: no control string stays."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as a list of one text part."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("units"))
    return F.array(part).cast(PARTS)


def _content(parts: Column, others: Column) -> Column:
    """The parts in a row: escaped text, and a placeholder at each place that ``others`` lists.

    Text parts that touch are escaped together, so no control string arises where they meet.
    """
    ends = F.concat(F.array(F.lit(-1)), others, F.array(F.size(parts)))

    def run(number: Column) -> Column:
        before, end = F.get(ends, number), F.get(ends, number + 1)
        texts = F.transform(F.slice(parts, before + 2, end - before - 1), lambda part: F.coalesce(part["text"], F.lit("")))
        placeholder = F.concat(F.lit("<|"), F.get(parts, end)["kind"], F.lit("|>"))
        return F.concat(escape(F.array_join(texts, "")), F.coalesce(placeholder, F.lit("")))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(others)), run), "")


def _tokens(part: Column) -> Column:
    each = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        each = F.when(part["kind"] == kind, tokens).otherwise(each)
    return (each * F.coalesce(part["units"], F.lit(1))).cast("long")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start and end in code points, end exclusive, of each
    ``loss_role`` content) and attachments (turn number from 0, kind, ref and tokens, in order).
    Turns stand in the order of ``turn``, those with an equal one by role and content, and a null
    turn comes first; repeated rows stay. Null roles and texts count as empty, null parts as none,
    a null conv_id as an id of its own. Parts of an unknown kind count as text.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    places = F.filter(
        F.sequence(F.lit(0), F.size("parts") - 1), lambda at: F.get("parts", at)["kind"].isin(*UNIT_TOKENS)
    )
    role = F.coalesce(F.col("role"), F.lit(""))
    visited = turns.select("conv_id", "turn", "role", parts.alias("parts")).withColumn("places", places)
    pieces = visited.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(
            F.lit(TURN_START), F.regexp_replace(escape(role), "\n", _ROLE_BREAK), F.lit("\n")
        ).alias("head"),
        _content(F.col("parts"), F.col("places")).alias("content"),
        F.transform(
            F.transform("places", lambda at: F.get("parts", at)),
            lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), _tokens(part).alias("tokens")),
        ).alias("others"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    size = F.length("head") + F.length("content") + len(TURN_END)
    start = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(TURN_END)
    placed = pieces.select(
        "*", (F.row_number().over(order) - 1).alias("number"), start.alias("start")
    )
    turn = F.struct(
        "number",
        F.concat("head", "content", F.lit(TURN_END)).alias("piece"),
        F.when(
            F.col("role") == loss_role,
            F.struct(F.col("start"), (F.col("start") + F.length("content")).alias("end")),
        ).alias("loss"),
        "others",
    )
    all_turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return all_turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.array_compact("turns.loss").alias("loss_spans"),
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.transform(
                    t["others"],
                    lambda other: F.struct(
                        t["number"].alias("turn"), other["kind"].alias("kind"), other["ref"].alias("ref"), other["tokens"].alias("tokens")
                    ),
                ),
            )
        ).alias("attachments"),
    )


def _read(formatted: Column, read_content: Callable[[Column], Column]) -> Column:
    """Role and content of every turn of a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    pieces = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        size = F.length(piece) - F.length(role) - 1 - len(TURN_END)
        return F.struct(
            unescape(F.replace(role, F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"),
            read_content(F.substring(piece, F.length(role) + 2, size)),
        )

    return F.transform(pieces, read)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text.

    Placeholders stand in the text as they were written. Where a text may say the same itself,
    ``read_parts`` tells them apart.
    """
    return _read(formatted, lambda content: unescape(content).alias("text"))


def read_parts(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and parts (kind and text).

    Neighbouring texts come back as one part and empty ones not at all; other parts have no text.
    """
    placeholder = rf"<\|({'|'.join(UNIT_TOKENS)})\|>"

    def parts(content: Column) -> Column:
        kinds = F.regexp_extract_all(content, F.lit(placeholder), F.lit(1))

        def pair(text: Column, number: Column) -> Column:
            said = F.struct(F.lit("text").alias("kind"), unescape(text).alias("text"))
            other = F.struct(F.get(kinds, number).alias("kind"), F.lit(None).cast("string").alias("text"))
            return F.array(said, other)

        both = F.flatten(F.transform(F.split(content, placeholder, -1), pair))
        return F.filter(both, lambda p: p["kind"].isNotNull() & F.coalesce(p["text"] != "", F.lit(True))).alias("parts")

    return _read(formatted, parts)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss, unescaped, nothing between the spans."""
    texts = F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    )
    return F.array_join(texts, "")
