"""Tests for reply trees and the chat template. All conversation turns are synthetic."""

import random

from pyspark.sql.functions import col

from matinee.llm import chat
from matinee.llm.queries import chat_digests
from tests.llm.support import sha256, with_clashing_columns
from tests.support import create_df, physical_plan, collect_rows

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MESSAGE_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, score DOUBLE, role STRING, text STRING"
)


def collect_branches(spark, rows, n):
    formatted = chat.format_reply_trees(
        with_clashing_columns(create_df(spark, rows, MESSAGE_SCHEMA)), n
    )
    turn_texts = chat.parse_turns(col("text"))["text"]
    return {
        (conv_id, rank): values
        for conv_id, rank, *values in collect_rows(
            formatted, "conv_id", "branch", "score", turn_texts
        )
    }


def test_formats_chat_template_and_loss_mask(spark):
    turns = create_df(
        spark, [(1, 5, "assistant", "😀 ###"), (1, 2, "user", "Hi")], TURN_SCHEMA
    )
    formatted = chat.format_conversations(turns)
    text, spans = formatted.select("text", "loss_spans").first()
    assert text == "### user:\nHi</turn>\n### assistant:\n😀 \\1</turn>\n"
    assert [text[start:end] for start, end in spans] == ["😀 \\1"]
    assert "Python" not in physical_plan(formatted) and "Arrow" not in physical_plan(
        formatted
    )


def test_top_branches_of_random_trees_match_reference_traversal(spark):
    rng, rows, expected = random.Random(3), [], {}
    for conv_id in range(12):
        paths, scores = {}, {}
        for node in range(rng.randint(1, 40)):
            parent = (
                None
                if node == 0 or rng.random() < 0.03
                else rng.randrange(max(0, node - 3), node)
            )
            paths[node], scores[node] = [*paths.get(parent, []), node], float(
                rng.randint(-1, 1)
            )
            rows.append((conv_id, node, parent, scores[node], "user", str(node)))
        leaves = paths.keys() - {path[-2] for path in paths.values() if len(path) > 1}
        ranked = sorted(
            (-sum(map(scores.get, paths[n])), -len(paths[n]), n) for n in leaves
        )
        for rank, (negated_score, _, leaf) in enumerate(ranked[:3], 1):
            expected[conv_id, rank] = [-negated_score, list(map(str, paths[leaf]))]
    assert collect_branches(spark, rows, 3) == expected


def test_linear_conversations_are_shuffled_once(spark):
    turns = create_df(
        spark, [(n % 5, n, "user", str(n)) for n in range(20)], TURN_SCHEMA
    )
    assert (
        physical_plan(chat.format_conversations(turns)).count("hashpartitioning") == 1
    )


def test_high_fanout_tree_returns_only_top_branches(spark):
    replies = [(1, n, 0, float(n), "assistant", str(n)) for n in range(1, 30_000)]
    assert collect_branches(spark, [(1, 0, None, 0.0, "user", "ask"), *replies], 2) == {
        (1, 1): [29_999.0, ["ask", "29999"]],
        (1, 2): [29_998.0, ["ask", "29998"]],
    }


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, None, "user", "orphan"),
        (1, 2, 1, float("nan"), "user", "reply"),
        (1, None, 1, 5.0, "user", "no id"),
        (2, 1, 2, 1.0, "user", "cycle"),
        (2, 2, 1, 1.0, "user", "cycle"),
        (2, 3, 2, 1.0, "user", "below the cycle"),
        (2, 4, None, 1.0, "user", "sound"),
        (3, 1, 1, 1.0, "user", "its own parent"),
        (None, 1, None, 1.0, "user", "twice"),
        (None, 1, None, 2.0, "user", "twice"),
    ]
    assert collect_branches(spark, rows, 5) == {
        (1, 1): [0.0, ["orphan", "reply"]],
        (2, 1): [1.0, ["sound"]],
        (None, 1): [2.0, ["twice", "twice"]],
    }


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "3",
        "#",
        "##",
        " ",
        "</turn>",
        "</",
        "turn>",
        "\n",
        ":",
        "\ufeff",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            role,
            rng.choice([None, make_random_text()]),
        )
        for role in (
            rng.choice(["assistant", "assistant", None, make_random_text()])
            for _ in range(500)
        )
    ]
    rows += rows[:20] + [(50, turn, "assistant", "é" * 3000) for turn in range(300)]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (99999 if n is None else n, r or "", t or "")
            for c, n, r, t in rows
            if c == conv_id
        )
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        expected[conv_id] = [
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        ]
    turns = with_clashing_columns(
        create_df(spark, rows, TURN_SCHEMA), "message_id", "score"
    )
    digests = collect_rows(
        chat_digests(chat.format_conversations(turns)).drop("formatted_chars")
    )
    assert {conv_id: values for conv_id, *values in digests} == expected


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(create_df(spark, [], TURN_SCHEMA)).count() == 0
