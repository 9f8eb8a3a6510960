"""Tests for preference pair formatting. All chat turns are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.preferences import ChatTemplate, format_preferences
from tests.llm.helpers import assert_native_plan

SHORT_TEMPLATE = ChatTemplate(opening="<", separator=">", closing=";")


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def loss_span_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_loss_spans"]]


def test_shared_prompt_is_rendered_once(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2?")]
    chosen = [
        *prompt_turns,
        (1, 2, "assistant", "4 😀"),
        (1, 3, "user", "Sure?"),
        (1, 4, "assistant", "Yes"),
    ]
    result_df = format_preferences(
        make_turns(spark, chosen),
        make_turns(spark, [*prompt_turns, (1, 2, "assistant", "5")]),
    )
    (row,) = result_df.collect()
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2?<|im_end|>\n"
    )
    assert row.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert loss_span_texts(row, "chosen") == ["4 😀<|im_end|>\n", "Yes<|im_end|>\n"]
    assert (row.part, row.prompt_turns, row.is_trainable) == (0, 2, True)
    assert_native_plan(result_df)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_pairs_match_reference_rendering(spark, turns_per_part):
    rng = random.Random(1)

    def generate_turns():
        texts = rng.choices(["", "a", "é" * 50_000], k=rng.randrange(7))
        return [(rng.choice(["user", "assistant"]), text) for text in texts]

    def render(turns):
        return "".join(f"<{role}>{text};" for role, text in turns)

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(40))
    ]
    sides = [
        [
            (n, index, *turn)
            for n, pair in enumerate(pairs)
            for index, turn in enumerate(pair[k])
        ]
        for k in (0, 1)
    ]
    rows = sorted(
        format_preferences(
            *(make_turns(spark, side) for side in sides), SHORT_TEMPLATE, turns_per_part
        ).collect()
    )
    for n, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == n]
        prefix_length = max(
            k
            for k in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:k] == rejected[:k]
        )
        assert "".join(row.prompt for row in parts) == render(chosen[:prefix_length])
        for side, completion in (
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            assert "".join(row[side] for row in parts) == render(completion)
            assistant_texts = [
                f"{text};" for role, text in completion if role == "assistant"
            ]
            assert [
                text for row in parts for text in loss_span_texts(row, side)
            ] == assistant_texts


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    prompt_turns = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    chosen_df = make_turns(
        spark,
        [*prompt_turns, (None, 1, "assistant", None), (2, 0, "assistant", "alone")],
    )
    rejected_df = make_turns(spark, prompt_turns[::-1]).withColumns(
        {"part": lit("mine"), "side": lit("mine")}
    )
    rows = {
        row.conv_id: row
        for row in format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE).collect()
    }
    assert rows[None][3:6] == ("<unknown>;<user>a;<user>b;", "<assistant>;", "")
    assert rows[2][3:6] == ("", "<assistant>alone;", "")
    assert not any(row.is_trainable for row in rows.values())
    assert format_preferences(chosen_df.limit(0), chosen_df.limit(0)).isEmpty()
