"""Tests for chat formatting. All chat turns are synthetic test data."""

import random
import re
from collections import defaultdict
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.support import table
from tillroll.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[$start]", "[(text]", "[.*]", "[end|]")


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "\U0001f381 </turn>"),
        (1, 0, "user", "a < b \\ c"),
        (1, 3, "assistant", None),
        (1, 1, "user", "<\\more>"),
    ]
    result = format_conversations(
        corpora.with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    )
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(result))
    ((_, _, formatted, spans),) = result.collect()
    assert formatted == (
        "<turn>user<text>a < b \\ c<more><\\\\more></turn>\n"
        "<turn>assistant<text>\U0001f381 <\\/turn><more></turn>\n"
    )
    assert [formatted[start:end] for start, end in spans] == [
        "\U0001f381 <\\/turn>",
        "",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, template):
    rng, markers = random.Random(1), astuple(template)
    fragments = [
        *markers,
        *(m[1:] for m in markers),
        markers[0][0],
        "\\",
        "\n",
        "$1",
        "\U0001f381",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None, "assistant" + markers[1]]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            role,
            generate_text(),
        )
        for role in rng.choices(roles, k=600)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", "<\\" * 200_000),
    ]
    rows += [(52, turn, rng.choice(roles), generate_text()) for turn in range(-5, 400)]
    formatted = F.col("formatted")
    parts_df = format_conversations(
        table(spark, rows, TURN_SCHEMA), template, turns_per_part=50
    ).select(
        "conv_id",
        "part",
        parse_turns(formatted, template),
        extract_masked_texts(formatted, F.col("loss_spans"), template),
    )
    parsed = defaultdict(list)
    masked = defaultdict(list)
    expected = defaultdict(list)
    for conv_id, _, turns, texts in sorted(
        parts_df.collect(), key=lambda row: row.part
    ):
        assert len(turns) <= 50
        parsed[conv_id] += turns
        masked[conv_id] += texts
    normalized = [
        (-99 if turn is None else turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for _, role, text, conv_id in sorted(normalized, key=lambda row: row[:3]):
        expected[conv_id].append((role, text))
    assert parsed == expected
    assert masked == {
        conv_id: [text for role, text in parsed[conv_id] if role == "assistant"]
        for conv_id in parsed
    }


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURN_SCHEMA)).isEmpty()


@pytest.mark.parametrize("end", ["###", "<a<b", "<turn>>", "<\\end>", "<"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError, match="(?i)marker"):
        ChatTemplate(turn_end=end)
