"""Tests for preference pair formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from crewbook.llm.preferences import ChatTemplate, format_preferences
from tests.compare import assert_rows_equal

SHORT_TEMPLATE = ChatTemplate(
    opening="<", after_role=">", closing="|", trained_role="bot"
)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("side", "place", "part", "prompt", "end")}
    )


def reference_preference_pair(conv_id, *sides):
    def get_sorted_turns(rows):
        distinct_turns = {
            (turn is None, turn, role or "unknown", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        }
        return [turn[2:] for turn in sorted(distinct_turns)]

    def render(conversation):
        text, mask = "", []
        for role, content in conversation:
            text += f"<{role}>{content}|"
            mask += [{"start": len(text) - len(content) - 1, "end": len(text)}] * (
                role == "bot"
            )
        return text, mask

    chosen, rejected = map(get_sorted_turns, sides)
    prefix_len = max(
        n
        for n in range(min(len(chosen), len(rejected)) + 1)
        if chosen[:n] == rejected[:n]
    )
    texts, masks = zip(render(chosen[prefix_len:]), render(rejected[prefix_len:]))
    return (
        conv_id,
        prefix_len,
        render(chosen[:prefix_len])[0],
        *texts,
        *masks,
        all(masks),
    )


def test_formats_prompt_completions_and_loss_masks(spark):
    prompt_turns = [(1, 0, "user", "hi"), (1, 1, "bot", "yes?"), (1, 2, "user", "2+2")]
    chosen = [
        *prompt_turns,
        (1, 3, "bot", "4"),
        (1, 4, "user", "ta"),
        (1, 5, "bot", "ok"),
    ]
    rejected = [*prompt_turns, (1, 3, "bot", "𝟓"), (1, 4, "user", "ta")]
    (pair,) = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), SHORT_TEMPLATE
    ).collect()
    assert pair[1:5] == (
        3,
        "<user>hi|<bot>yes?|<user>2+2|",
        "<bot>4|<user>ta|<bot>ok|",
        "<bot>𝟓|<user>ta|",
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == ["4|", "ok|"]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == ["𝟓|"]


def test_edge_case_conversations_match_reference(strained):
    rng = random.Random(5)

    def make_random_turn():
        turn = rng.choice([None, *range(6)])
        role = rng.choice([None, "user", "bot", "bot"])
        return (
            rng.choice([None, *range(200)]),
            turn,
            role,
            rng.choice([None, "", "a", "é𝔘"]),
        )

    chosen = [make_random_turn() for _ in range(900)] + [
        (3, 9, "bot", "long " * 100_000)
    ]
    rejected = [row for row in chosen if rng.random() < 0.9] + [
        make_random_turn() for _ in range(60)
    ]
    chosen += chosen[:50] + [(500, 0, "bot", "alone")]
    conv_ids = {row[0] for row in chosen + rejected} - {None}
    actual = format_preferences(
        make_turns_df(strained, chosen),
        make_turns_df(strained, rejected),
        SHORT_TEMPLATE,
    )
    assert_rows_equal(
        actual,
        [reference_preference_pair(conv_id, chosen, rejected) for conv_id in conv_ids],
    )


def test_empty_input(spark):
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, [])
    ).isEmpty()
