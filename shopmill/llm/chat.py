"""Format conversations of typed content parts as training text with a loss mask.

The chat template renders each turn as ``<|turn|>role<|body|>parts<|end|>`` plus a newline, with
newlines between parts. Text parts are escaped. Image, audio and document parts become placeholders
such as ``<|image|>``, and are recorded with their URI and the number of tokens they expand to.

Escaping doubles every backslash and inserts one after the first character of each control string.
It is reversible, and prevents text from injecting this template's markers or ``[INST]``-style ones.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.llm.expressions import bytes_inside_spans, span

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>")

_PART_SEPARATOR = "\n"


def escape(text: Column) -> Column:
    escaped = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        escaped = F.replace(
            escaped, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
        )
    return escaped


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on part type, treating unknown types as text."""

    def __call__(self, part: Column) -> Column:
        return (
            F.when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .when(part.type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to a struct of ``content`` and ``attachment`` (null for text parts).

    An attachment with a missing or non-positive size defaults to ``unsized_tokens`` tokens.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def text(self, part: Column) -> Column:
        return F.struct(
            escape(part.text).alias("content"), F.lit(None).alias("attachment")
        )

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            _normalize_size(side / self.patch_pixels)
            for side in (part.width, part.height)
        )
        return self._placeholder(part, n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            part, _normalize_size(part.seconds * self.audio_tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            part, _normalize_size(part.pages) * self.tokens_per_page
        )

    def _placeholder(self, part: Column, tokens: Column) -> Column:
        attachment = F.struct(
            part.type.alias("type"),
            part.uri.alias("uri"),
            F.coalesce(tokens, F.lit(self.unsized_tokens)).alias("tokens"),
        )
        content = F.concat(F.lit("<|"), part.type, F.lit("|>"))
        return F.struct(content.alias("content"), attachment.alias("attachment"))


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only message."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    messages: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``parts``) as one row per conversation.

    The output has ``conv_id``, ``segment``, the ``formatted`` text, ``loss_spans`` (the UTF-8 byte
    range of each text part from ``trained_role``), ``attachments`` (type, uri, tokens and
    placeholder byte offset, in text order) and their total token count, ``attachment_tokens``.

    Messages are ordered by ``turn`` (nulls last), role and content; duplicates are separate turns.
    A null role, text or parts array is treated as empty, and null ``conv_id`` values form one group.
    Each output row must fit in a single task, so set ``turns_per_row`` for unbounded logs: each
    range of that many turn numbers becomes its own ``segment``. Otherwise ``segment`` is always 0.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    keys = ["conv_id", "segment"]
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    parts = (
        messages.select("conv_id", segment.alias("segment"), "turn", "role", "parts")
        .withColumn("number", F.row_number().over(turn_window))
        .withColumn("count", F.array_size("parts"))
        .select(
            *keys,
            "number",
            "role",
            "count",
            F.posexplode_outer("parts").alias("at", "part"),
        )
    )
    turn_header = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    rendered_parts = parts.select(
        *keys,
        "number",
        "at",
        "role",
        F.when(F.col("at") > 0, _PART_SEPARATOR).otherwise(turn_header).alias("before"),
        F.inline(F.array(flattener(F.col("part")))),
        F.when(F.col("at") < F.col("count") - 1, "").otherwise(END).alias("after"),
    ).withColumn("piece", F.concat("before", "content", "after"))

    cumulative_window = Window.partitionBy(*keys).orderBy("number", "at")
    stop = F.sum(F.octet_length("piece")).over(cumulative_window) - F.octet_length(
        "after"
    )
    with_offsets = rendered_parts.withColumn("stop", stop).withColumn(
        "start", F.col("stop") - F.octet_length("content")
    )
    is_trained = (
        (F.col("role") == trained_role)
        & F.isnull("attachment")
        & (F.col("content") != "")
    )

    def collect_ordered(value: Column) -> Column:
        entry = F.when(value.isNotNull(), F.struct("start", value.alias("value")))
        return F.sort_array(F.collect_list(entry))["value"]

    return with_offsets.groupBy(*keys).agg(
        F.concat_ws("", collect_ordered(F.col("piece"))).alias("formatted"),
        collect_ordered(F.when(is_trained, span(F.col("start"), F.col("stop")))).alias(
            "loss_spans"
        ),
        collect_ordered(F.col("attachment").withField("start", F.col("start"))).alias(
            "attachments"
        ),
        F.coalesce(F.sum("attachment.tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Extract the ``role`` and unescaped ``text`` of each turn, leaving placeholders in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.substring_index(turn, BODY, side) for side in (1, -1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turn_pattern = f"(?s){re.escape(TURN)}(.*?){re.escape(END)}"
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by ``loss_spans``."""
    return unescape(bytes_inside_spans(formatted, loss_spans).cast("string"))


def _normalize_size(size: Column) -> Column:
    """Round ``size`` up, or return null unless ``0 < size < 2**31``."""
    return F.when((size > 0) & (size < 2**31), F.ceil(size))
