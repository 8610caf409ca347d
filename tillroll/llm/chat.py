"""Format conversations as training text with a loss mask, using only Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into one message, and the messages are concatenated::

    <turn>user<text>Hello<more>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a text or role is escaped with a backslash after its first character, as is any
sequence that looks like an escaped marker. Nothing else changes, so turns can always be parsed back.

Null texts and roles become empty strings. Null turn numbers sort first, and ties are ordered by
role and text. Duplicate rows are preserved, rows with a null ``conv_id`` form one conversation,
and other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """The four chat markers. All must start with the same character and contain it only once."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    text_break: str = "<more>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        prefix = self.turn_start[:1]
        if any(len(m) < 2 or m.rfind(prefix) != 0 or {*m} & {*"\\\n"} for m in markers):
            raise ValueError(
                "Markers must share their first character and hold no backslash"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("No marker may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape every marker in the text."""
        return F.regexp_replace(text, self._before_marker_tail(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove the escaping added by ``escape``."""
        return F.regexp_replace(text, self._before_marker_tail(r"\\"), "$1")

    def _before_marker_tail(self, escape_pattern: str) -> str:
        suffixes = "|".join(_quote_regex(marker[1:]) for marker in astuple(self))
        return rf"({_quote_regex(self.turn_start[0])}){escape_pattern}(?=\\*+(?:{suffixes}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` holds the ``start`` and ``end`` of each text from ``trained_roles``, as zero-based
    code point offsets. Turn numbers are bucketed into parts of ``turns_per_part``, so a very long
    conversation is spread over many rows and tasks while a typical one is a single row. Parts can
    be concatenated in order; messages are not merged across them. Turns with the same number are
    always in the same part.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text))).alias(
        "turns"
    )
    parts = (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id", part)
        .agg(sorted_turns)
    )
    segments = _render_segments(
        _merge_consecutive_turns(F.col("turns")), template, trained_roles
    ).alias("pieces")
    rendered = F.transform(
        "pieces", lambda s: F.concat(s["opening"], s["text"], s["closing"])
    )
    return parts.select("conv_id", "part", segments).select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an ordered array of ``(role, text)`` turns."""

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(
            F.substring_index(role_and_body[0], template.turn_start, -1)
        )
        return F.transform(
            F.split(role_and_body[1], _quote_regex(template.text_break)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = F.split(formatted, _quote_regex(template.turn_end + "\n"))
    split_messages = F.transform(
        messages, lambda message: F.split(message, _quote_regex(template.text_start))
    )
    return F.flatten(
        F.transform(
            F.filter(split_messages, lambda fields: F.size(fields) == 2), parse_message
        )
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of sorted turns with the same role into one ``(role, texts)`` message."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))

        def append_message(previous: Column, texts: Column) -> Column:
            message = F.struct(turn["role"].alias("role"), texts.alias("texts"))
            return F.array_append(previous, message)

        all_but_last = F.slice(messages, 1, F.size(messages) - 1)
        merged = append_message(
            all_but_last, F.array_append(last["texts"], turn["text"])
        )
        appended = append_message(messages, F.array(turn["text"]))
        return F.when(last["role"] == turn["role"], merged).otherwise(appended)

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, add_turn)


def _render_segments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return one segment per text, holding the escaped text and its surrounding markers."""

    def render_message(message: Column) -> Column:
        role, texts = message["role"], message["texts"]
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(role),
            F.lit(template.text_start),
        )

        def render_segment(text: Column, idx: Column) -> Column:
            is_last = idx == F.size(texts) - 1
            return F.struct(
                F.when(idx == 0, header)
                .otherwise(template.text_break)
                .alias("opening"),
                template.escape(text).alias("text"),
                F.when(is_last, template.turn_end + "\n")
                .otherwise("")
                .alias("closing"),
                role.isin(list(trained_roles)).alias("trained"),
            )

        return F.transform(texts, render_segment)

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["written"] + F.length(segment["opening"])
        end = start + F.length(segment["text"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + F.length(segment["closing"])).alias("written"),
            F.when(segment["trained"], with_span)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("written"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial_state, add_segment, lambda acc: acc["spans"])
