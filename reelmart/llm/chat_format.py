"""The chat template and its loss mask, by built-in expressions alone.

A turn is written as ``<turn role>``, a line feed, its text, ``</turn>`` and a line feed. Wherever a
text has ``<turn`` or ``</turn``, with or without backslashes after the bracket, it gets one more
backslash there. So no text can open or close a turn, and all other text stays as it is. Roles are
percent-encoded. Formatted parts of a conversation can simply be joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.expressions import let

TRAINED_ROLES = ("assistant",)

_OPEN = "<turn "
_OPENED = ">\n"
_CLOSE = "</turn>\n"
_SPANS_SCHEMA = "array<struct<start long, length long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def _render_turns(turns: Column, trained_roles: Sequence[str]) -> Column:
    def written(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        head = F.concat(F.lit(_OPEN), F.url_encode(role), F.lit(_OPENED))
        is_trained = role.isin(*trained_roles)
        return F.struct(
            head.alias("head"), escape(text).alias("body"), is_trained.alias("trained")
        )

    def advance(state: Column, part: Column) -> Column:
        start = state["done"] + F.length(part["head"])
        length = F.length(part["body"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(part["trained"], F.concat(state["spans"], F.array(span)))
        done = start + length + len(_CLOSE)
        return F.struct(
            done.alias("done"), spans.otherwise(state["spans"]).alias("spans")
        )

    def joined(parts: Column) -> Column:
        texts = F.transform(
            parts, lambda part: F.concat(part["head"], part["body"], F.lit(_CLOSE))
        )
        start = F.struct(
            F.lit(0).cast("long").alias("done"),
            F.array().cast(_SPANS_SCHEMA).alias("spans"),
        )
        spans = F.aggregate(parts, start, advance)["spans"]
        return F.struct(
            F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
        )

    return let(F.transform(turns, written), joined)


def format_turns(
    chats: DataFrame,
    keep: Sequence[str] = ("conv_id",),
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Per row the columns to ``keep``, its ``turns`` as ``formatted`` text, and ``loss_spans``.

    There is a span for the text of each turn of a trained role, with its ``start`` from 0 and its
    ``length`` in code points. A null role or text is empty, no turns give an empty text, and null
    turns give nulls. Each row stands alone, so a conversation of any length can come in parts.
    """
    return chats.select(
        *keep, F.inline(F.array(_render_turns(F.col("turns"), trained_roles)))
    )


def parse_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made from."""

    def turn(block: Column) -> Column:
        head = F.substring_index(block, _OPENED, 1)
        role = F.url_decode(F.substr(head, F.lit(len(_OPEN) + 1)))
        text = unescape(F.substr(block, F.length(head) + len(_OPENED) + 1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""

    def text(span: Column) -> Column:
        return unescape(F.substr(formatted, span["start"] + 1, span["length"]))

    return F.transform(loss_spans, text)
