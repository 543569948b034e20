"""Render conversations of typed content parts as training text, using only built-in functions.

A turn is serialized as ``<turn role="user">`` and a newline, its content, then ``</turn>`` and a
newline. An attachment is rendered inline as a placeholder such as ``<image tokens="255"/>``.
The characters ``&``, ``<`` and ``"`` are escaped as entities in texts and roles, so input cannot
inject turn delimiters or placeholders, and the output can always be parsed back.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillwise.llm.expressions import let, span

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# Order matters: the ampersand must be escaped first and unescaped last.
_ENTITIES = {"&": "&amp;", "<": "&lt;", '"': "&quot;"}
_OPEN = '<turn role="'
_OPENED = '">\n'
_CLOSE = "</turn>\n"


@dataclass(frozen=True)
class PartVisitor:
    """Estimates the token count of each part type. Subclass it to support another model.

    A size that is null, negative or out of range is treated as the minimum size.
    """

    bytes_per_token: float = 4.0
    image_tile: int = 512
    image_base_tokens: int = 85
    image_tile_tokens: int = 170
    audio_tokens_per_second: int = 25
    document_page_tokens: int = 750

    def visit_text(self, part: Column) -> Column:
        """Estimate tokens from the byte length, since the exact count depends on the tokenizer."""
        return ceil(octet_length(_or_empty(part["text"])) / self.bytes_per_token)

    def visit_image(self, part: Column) -> Column:
        """Count image tokens as a base cost plus a cost per tile."""
        tiles_x, tiles_y = (
            _at_least_one(part[dim] / self.image_tile) for dim in ("width", "height")
        )
        return self.image_base_tokens + self.image_tile_tokens * tiles_x * tiles_y

    def visit_audio(self, part: Column) -> Column:
        """Count audio tokens at a fixed rate per second."""
        return _at_least_one(part["seconds"] * self.audio_tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        """Count document tokens at a fixed rate per page."""
        return _at_least_one(part["pages"]) * self.document_page_tokens

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``type``, ``uri``, ``tokens`` and ``rendered`` text.

        A part with an unknown or null type is treated as text.
        """
        part_type = lit("text")
        tokens = self.visit_text(part)
        for name, handler in self._attachment_visits().items():
            part_type = when(part["type"] == name, name).otherwise(part_type)
            tokens = when(part["type"] == name, handler(part)).otherwise(tokens)
        placeholder = format_string('<%s tokens="%d"/>', part_type, tokens)
        rendered = when(part_type == "text", escape(part["text"])).otherwise(
            placeholder
        )
        fields = {
            "type": part_type,
            "uri": part["uri"],
            "tokens": tokens,
            "rendered": rendered,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def _attachment_visits(self) -> dict[str, Callable[[Column], Column]]:
        return {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Render messages with ``conv_id``, ``turn``, ``role`` and ``parts`` (``PART_SCHEMA`` array).

    Returns one row per conversation with ``conv_id``, ``segment``, ``n_turns``, the ``formatted``
    text, the ``loss_mask`` as UTF-8 byte spans covering the content of ``target_role``, the
    ``attachments`` in placeholder order, and ``content_tokens`` summed over all parts.

    An output row must fit in a single task. For unbounded conversations, set ``segment_turns`` to
    emit one row per range of that many turn numbers, indexed by ``segment``.

    Messages are ordered by turn (nulls last), then by role and content. Duplicate rows are kept as
    separate turns. A null role, text or parts array is treated as empty, and messages with a null
    id are grouped into one conversation. Other columns are ignored.
    """
    visited = col("visited")
    segment = (
        floor(col("turn") / segment_turns) if segment_turns else lit(0).cast("long")
    )
    attachments = F.filter(visited, lambda part: part["type"] != "text")
    turns_df = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        _or_empty(col("role")).alias("role"),
        transform(coalesce("parts", array()), visitor.visit).alias("visited"),
    ).select(
        "conv_id",
        "segment",
        "turn",
        "role",
        concat(lit(_OPEN), escape(col("role")), lit(_OPENED)).alias("head"),
        concat_ws("", visited["rendered"]).alias("content"),
        transform(attachments, lambda part: part.dropFields("rendered")).alias(
            "attachments"
        ),
        expr("aggregate(visited.tokens, 0L, (total, more) -> total + more)").alias(
            "tokens"
        ),
    )

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "content", "attachments"
    )
    text = concat("head", "content", lit(_CLOSE))
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = turns_df.withColumn(
        "end", F.sum(octet_length(text)).over(running_window) - len(_CLOSE)
    )
    end = col("end")
    loss_span = when(
        col("role") == target_role, span(end - octet_length("content"), end)
    )
    turn = struct(end, text.alias("text"), loss_span.alias("loss"), "attachments")
    segments_df = offsets_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.sum("tokens").alias("content_tokens"),
    )
    return segments_df.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", "turns.text").alias("formatted"),
        array_compact("turns.loss").alias("loss_mask"),
        flatten("turns.attachments").alias("attachments"),
        "content_tokens",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into ``role`` and ``text`` structs, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(turn, _OPENED, 2)
        role = substr(header_and_body[0], lit(len(_OPEN) + 1))
        return struct(
            unescape(role).alias("role"), unescape(header_and_body[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, concatenated without a separator and unescaped."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda s: substring(text_bytes, s.start + 1, s.end - s.start).cast(
                "string"
            ),
        )

    return unescape(concat_ws("", let(formatted.cast("binary"), extract_spans)))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Compute sizes and checksums of formatted conversations to reconcile against the source."""
    formatted = col("formatted")
    parsed_df = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": masked_text(formatted, col("loss_mask")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "content_tokens",
    )


def escape(text: Column) -> Column:
    """Escape markup characters as entities. Null becomes an empty string."""
    text = _or_empty(text)
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Decode the entities produced by ``escape``."""
    for character, entity in reversed(_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def _or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _at_least_one(value: Column) -> Column:
    return greatest(ceil(when(value < 2**31, value)), lit(1))
