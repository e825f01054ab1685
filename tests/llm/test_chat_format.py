"""Round-trip tests for conversation formatting. All chat turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from dagloom.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from dagloom.llm.queries import compute_chat_digests
from dagloom.llm.tables import SCHEMAS
from tests.llm.corpus import create_docs_df, prose, generate_sample_rows
from tests.support import assert_same_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, 0, None, ""),
    (1, None, "assistant", "no turn number"),
    (2, 0, "user", "tie b"),
    (2, 0, "user", "tie a"),
    (2, 1, "assistant", "repeated é🙂"),
    (2, 1, "assistant", "repeated é🙂"),
    (None, 0, "assistant", prose(0, 30_000)),
    *((3, turn, "assistant", f"turn {turn}") for turn in range(2_000)),
]


def group_conversations(rows) -> dict:
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted_rows:
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def get_assistant_text(turns) -> str:
    return "".join(text for role, text in turns if role == "assistant")


def test_minimally_escapes_only_conflicting_content(spark):
    texts = [r"C:\dir \n # fine", "a </turn> ### b", r"<\/turn> and </turn>"]
    turns_df = create_docs_df(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)],
        TURNS_SCHEMA,
    )
    chat = format_conversations(turns_df).first()
    expected_bodies = [texts[0], r"a <\/turn> #\## b", r"<\\/turn> and <\/turn>"]
    assert chat.formatted == "".join(
        f"### assistant:\n{body}</turn>\n" for body in expected_bodies
    )
    assert [
        chat.formatted.encode()[start : start + length].decode()
        for start, length in chat.loss_spans
    ] == expected_bodies


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "<|text|>", "<|end|>"),
        ChatTemplate("###[", "]$1", "🙂.*"),
    ],
    ids=["default", "tags", "odd"],
)
def test_adversarial_turns_round_trip(spark, template):
    delimiters = (template.opening, template.after_role, template.closing)
    fragments = [
        *delimiters,
        *"".join(delimiters),
        *(delimiter[1:] for delimiter in delimiters),
        "\\",
        "\\",
        "\n",
        "é",
    ]
    rng = random.Random(0)

    def generate_text(fragment_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (*divmod(i, 4), rng.choice(["assistant", generate_text(5)]), generate_text(14))
        for i in range(1_600)
    ]
    chats_df = format_conversations(create_docs_df(spark, rows, TURNS_SCHEMA), template)
    formatted_col = col("formatted")
    loss_col = extract_loss_text(formatted_col, col("loss_spans"), template)
    expected = [
        (conv_id, turns, get_assistant_text(turns))
        for conv_id, turns in group_conversations(rows).items()
    ]
    assert_same_rows(
        chats_df.select(
            "conv_id",
            template.parse(formatted_col).alias("turns"),
            loss_col.alias("loss"),
        ),
        expected,
    )


def test_malformed_text_parses_to_null(spark):
    malformed_texts = [
        "### user:\nno end",
        "user:\nno start</turn>\n",
        "### user</turn>\n",
        "### user:\na ### b</turn>\n",
    ]
    parsed_df = spark.createDataFrame(zip(malformed_texts), "text string").select(
        ChatTemplate().parse(col("text"))
    )
    assert [turns for turns, in parsed_df.collect()] == [None, [None], [None], [None]]


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_TURNS, []], ids=["sample", "odd", "empty"]
)
def test_digests_match_source_conversations(spark, rows):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        generate_sample_rows("conversations", "conv_id", "turn", "role", "text")
        if rows is None
        else rows
    )
    expected = [
        (
            conv_id,
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(get_assistant_text(turns)),
            sha256(get_assistant_text(turns)),
            sum(len(f"### {role}:\n{text}</turn>\n") for role, text in turns),
        )
        for conv_id, turns in group_conversations(rows).items()
    ]
    assert_same_rows(
        compute_chat_digests(create_docs_df(spark, rows, TURNS_SCHEMA)), expected
    )
