"""Exact round-trip tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key, create_df, get_physical_plan
from tripcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarize_round_trip,
    extract_loss_texts,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_only_conflicting_turns_are_escaped(spark):
    rows = [(1, 1, "assistant", "é </turn>\\"), (1, 0, "user", "a <b>")]
    (row,) = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        row.formatted
        == r"<turn>user<text>a <b></turn><turn>assistant<text>é <\/turn>\\</turn>"
    )
    assert (row.loss_spans, row.n_escaped) == ([(49, 62)], 1)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("##", ": ", "[end]\n")]
)
def test_adversarial_content_round_trips(spark, template):
    rng = Random(1)
    fragments = [
        *template.markers,
        *"".join(template.markers),
        "\\",
        "\\\\",
        "\n",
        "$1",
        "\U0001f30d",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", template.parse(text), extract_loss_texts(text, spans)
    )
    assert sorted(parsed_df.collect()) == [
        (conv_id, turns, [content for role, content in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "<turn>a<text>b",
        "x<turn>a<text>b</turn>",
        "<turn>a<text><turn></turn>",
        "</turn>",
    ]
    texts_df = create_df(
        spark, [(text,) for text in (*malformed, None, "")], "text string"
    )
    parsed = texts_df.select(ChatTemplate().parse(col("text"))).collect()
    assert [row[0] for row in parsed] == [None] * 5 + [[]]


def test_edge_case_rows_are_ordered_deterministically_without_python_udfs(spark):
    long_text = "\\</turn>" * 100_000
    ordered_turns = [
        (None, None),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", long_text),
        ("x", ""),
    ]
    rows = [
        (None, turn, *message)
        for turn, message in zip([-1, 2, 2, 3, None], ordered_turns)
    ][::-1]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "head", "body", "end", "formatted"
    )
    report_df = summarize_round_trip(format_conversations(turns_df))
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for role, text in ordered_turns
    )
    assert (
        "Python" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("Exchange") == 1
    )
    assert report_df.drop("formatted_chars").collect() == [
        (None, 5, sha256(transcript.encode()).hexdigest(), 2 + len(long_text))
        + (sha256(f"aa{long_text}".encode()).hexdigest(),)
    ]
    assert not format_conversations(turns_df.limit(0)).collect()


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = create_df(
        spark, [(1, turn, "assistant", f"{turn}\\") for turn in range(25)], TURNS_SCHEMA
    )
    parts = collect_by_key(format_conversations(turns_df, part_turns=10), "part")
    expected = format_conversations(turns_df).first().formatted
    assert "".join(parts[index].formatted for index in range(3)) == expected


def test_ambiguous_template_raises(spark):
    with pytest.raises(ValueError, match="no marker may contain another"):
        ChatTemplate("<a>", "<a>:", "</a>")
    turns_df = create_df(spark, [(1, 0, "user", "ends in #")], TURNS_SCHEMA)
    with pytest.raises(PySparkException, match="cannot render turn 0 of 1"):
        format_conversations(turns_df, ChatTemplate(closing="##")).collect()
