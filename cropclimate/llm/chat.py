"""Chat template formatting for multimodal conversations, using only built-in Spark functions.

A turn is ``(conv_id, turn, role, parts)``, and is rendered as::

    <|im_start|>role
    text and placeholders such as <|image|>, in the order of the parts<|im_end|>

A :class:`PartVisitor` defines the rendered text and expanded token count for each part type.
In text parts, a backslash is inserted after any ``<`` that is followed by ``|``, a backslash or
the end of the part, and roles are percent-encoded. This prevents special token injection, even
across two parts, and both encodings are lossless. Offsets are zero-based, in code points.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    left,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Start token, role, newline, end token, newline.
_TURN_OVERHEAD_TOKENS = 5


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type; omitted ``PART_FIELDS`` are null."""
    values = dict.fromkeys(PART_FIELDS, lit(None)) | {"type": lit(part_type), **fields}
    return struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


def build_text_turns(conversations: DataFrame) -> DataFrame:
    """Convert rows with a plain ``text`` column into turns with a single text part."""
    parts = array(content_part("text", text=col("text")))
    return conversations.select("conv_id", "turn", "role", parts.alias("parts"))


def escape(text: Column) -> Column:
    """Escape anything in the text that is, or could start, a special token."""
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def rendered_part(text: Column, tokens: Column) -> Column:
    """Build the ``(text, tokens)`` struct that a visitor returns for a part."""
    return struct(text.alias("text"), tokens.cast("long").alias("tokens"))


def _ceil_units(amount: Column) -> Column:
    """Round up to whole units, defaulting to 1 for null, non-positive or implausibly large values."""
    return when((amount > 0) & (amount < 2**24), ceil(amount)).otherwise(1)


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as its ``text`` and ``tokens``. Override methods to support other models."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type; a null part or type is treated as text."""
        part_type = coalesce(part["type"], lit("text"))
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        cases = [
            when(part_type == name, handler(part)) for name, handler in handlers.items()
        ]
        rendered = coalesce(*cases, self.visit_unknown(part))
        return struct(
            part_type.alias("type"), part["uri"].alias("uri"), rendered.alias("piece")
        )

    def visit_text(self, part: Column) -> Column:
        """Render the escaped text, estimating four bytes per token."""
        text = escape(coalesce(part["text"], lit("")))
        return rendered_part(
            text, ceil(coalesce(octet_length(part["text"]), lit(0)) / 4)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        n_cols, n_rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return rendered_part(lit("<|image|>"), n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        return rendered_part(
            lit("<|audio|>"), _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return rendered_part(
            lit("<|document|>"), _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Render a one-token placeholder to preserve the part's position and URI."""
        return rendered_part(lit("<|attachment|>"), lit(1))


def _parts_with_offsets(rendered_parts: Column, start_offset: Column) -> Column:
    """Return ``(start, length, type, uri, tokens)`` for each part in the concatenated text."""

    def append_part(acc: Column, part: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        start = coalesce(previous["start"] + previous["length"], start_offset).alias(
            "start"
        )
        length = F.length(part["piece"]["text"]).cast("long").alias("length")
        metadata = [part["type"].alias("type"), part["uri"].alias("uri")]
        span = struct(start, length, *metadata, part["piece"]["tokens"].alias("tokens"))
        return concat(acc, array(span))

    schema = "array<struct<start: long, length: long, type: string, uri: string, tokens: long>>"
    return aggregate(rendered_parts, array().cast(schema), append_part)


def format_turns(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template to each turn, without a shuffle.

    Returns ``(conv_id, turn, role, formatted, loss_spans, attachments, n_tokens)``.
    ``loss_spans`` holds the ``start`` and ``length`` of each text part from ``trained_roles``.
    ``attachments`` holds the same for each placeholder, plus its ``type``, ``uri`` and ``tokens``.
    ``n_tokens`` is the turn's token count with placeholders expanded. Null roles, texts and
    ``parts`` arrays are treated as empty.
    """
    rendered_parts = coalesce(transform("parts", visitor.visit), array()).alias(
        "visited"
    )
    role = coalesce("role", lit("")).alias("role")
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    body = array_join(col("visited.piece.text"), "")
    is_trained_role = col("role").isin(*trained_roles)
    loss_parts = F.filter(
        "placed", lambda part: is_trained_role & (part["type"] == "text")
    )
    loss_spans = transform(
        loss_parts, lambda part: part.dropFields("type", "uri", "tokens")
    )
    n_tokens = aggregate(
        "placed.tokens", lit(_TURN_OVERHEAD_TOKENS).cast("long"), lambda acc, x: acc + x
    )
    return (
        turns.select("conv_id", "turn", role, rendered_parts)
        .withColumn("placed", _parts_with_offsets(col("visited"), F.length(header)))
        .select(
            "conv_id",
            "turn",
            "role",
            concat(header, body, lit(TURN_END)).alias("formatted"),
            loss_spans.alias("loss_spans"),
            F.filter("placed", lambda part: part["type"] != "text").alias(
                "attachments"
            ),
            n_tokens.alias("n_tokens"),
        )
    )


def join_turns(formatted_turns: DataFrame, turns_per_segment: int = 128) -> DataFrame:
    """Concatenate formatted turns into conversation segments.

    Returns ``(conv_id, segment, formatted, loss_spans, attachments, n_turns, n_tokens)``.

    A segment covers ``turns_per_segment`` turn numbers, so most conversations fit in one row and
    very long ones are spread across tasks. Concatenating segments in ascending order, nulls last,
    gives the full text. Turns with a null number come last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    keys = ["conv_id", "segment"]
    length = F.length("formatted")
    content = left("formatted", length - len(TURN_END))
    window = Window.partitionBy(*keys).orderBy("turn", "role", content)
    offset = (
        F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0)) - length
    )

    def shift_spans(col_name: str) -> Column:
        shifted = transform(
            col_name,
            lambda span: span.withField("start", span["start"] + col("offset")),
        )
        return shifted.alias(col_name)

    turn = struct(
        "offset", "formatted", shift_spans("loss_spans"), shift_spans("attachments")
    )
    return (
        formatted_turns.withColumn("segment", floor(col("turn") / turns_per_segment))
        .withColumn("offset", offset)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            *keys,
            array_join("turns.formatted", "").alias("formatted"),
            flatten("turns.loss_spans").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            size("turns").cast("long").alias("n_turns"),
            "n_tokens",
        )
    )


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Apply :func:`format_turns`, then :func:`join_turns`."""
    return join_turns(format_turns(turns, visitor))


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted segment into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        header = substring_index(raw_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = unescape(substr(raw_turn, F.length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    raw_turns = array_remove(split(formatted, rf"\Q{TURN_END}\E"), "")
    return transform(raw_turns, parse_turn)


def loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the content parsed from segments.

    Comparing these with the source's digests verifies that formatting was lossless. Digests cannot
    be combined from partial results, so this audit collects each conversation into one row.
    """
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parsed_segment = struct(
        isnull("segment"),
        "segment",
        array_join(lines, "").alias("lines"),
        loss_text("formatted", "loss_spans").alias("loss"),
    )
    full_loss_text = array_join("read_back.loss", "")
    return (
        segments.withColumn("turns", parse_turns("formatted"))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            sort_array(collect_list(parsed_segment)).alias("read_back"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("read_back.lines", ""), 256).alias("turns_sha256"),
            F.length(full_loss_text).cast("long").alias("loss_chars"),
            sha2(full_loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
