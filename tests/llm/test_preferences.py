"""Tests for preference pair formatting, using synthetic chat turns."""

from __future__ import annotations

from carepace.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_records

COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", separator=" ", trained_role="a"
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def get_trained_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_selects_assistant_turns(spark):
    prefix_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    suffix_turns = [(1, 3, "user", "😀<|im_end|>"), (1, 4, "assistant", "Bye")]
    chosen, rejected = (
        [*suffix_turns, (1, 2, "assistant", answer), *prefix_turns]
        for answer in ("4", "5")
    )
    (row,) = collect_records(
        format_preferences(make_turns_df(spark, chosen), make_turns_df(spark, rejected))
    )
    assert (
        row["prompt"]
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["chosen"].startswith(
        "<|im_start|>assistant\n4<|im_end|>\n<|im_start|>user\n"
    )
    assert get_trained_spans(row, "chosen") == ["4<|im_end|>", "Bye<|im_end|>"]
    assert get_trained_spans(row, "rejected") == ["5<|im_end|>", "Bye<|im_end|>"]


def test_handles_edge_case_pairs(spark):
    long_text = "word " * 200_000
    shared_turns = [
        (1, 0, "u", "same"),
        (2, 0, "u", "q"),
        (4, None, None, None),
        (5, 0, "u", "b"),
        (None, 0, "u", "lost"),
    ]
    chosen = [
        *shared_turns,
        shared_turns[0],
        (2, 1, "a", long_text),
        (3, 0, "a", "alone"),
        (4, 0, "a", "x"),
        (5, 0, "u", "a"),
    ]
    rejected = [*shared_turns, (4, 0, "u", "x"), (5, 0, "u", "a"), (5, 0, "u", "c")]
    rows = collect_records(
        format_preferences(
            make_turns_df(spark, chosen),
            make_turns_df(spark, rejected),
            COMPACT_TEMPLATE,
        )
    )
    assert {
        r["conv_id"]: (r["n_prompt_turns"], r["prompt"], r["chosen"], r["rejected"])
        for r in rows
    } == {
        1: (1, "[u:same] ", "", ""),
        2: (1, "[u:q] ", f"[a:{long_text}] ", ""),
        3: (0, "", "[a:alone] ", ""),
        4: (1, "[unknown:] ", "[a:x] ", "[u:x] "),
        5: (2, "[u:a] [u:b] ", "", "[u:c] "),
    }
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, [])
    ).isEmpty()


def test_splits_long_conversation_into_parts_losslessly(spark):
    chosen = [(1, turn, "ua"[turn % 2], str(turn)) for turn in range(30)]
    input_dfs = make_turns_df(spark, chosen), make_turns_df(
        spark, [(1, 13, "a", "other") if row[1] == 13 else row for row in chosen]
    )
    (unsplit,) = collect_records(format_preferences(*input_dfs, COMPACT_TEMPLATE))
    parts = collect_records(
        format_preferences(*input_dfs, COMPACT_TEMPLATE, turns_per_part=4).orderBy(
            "part"
        )
    )
    assert [part["n_prompt_turns"] for part in parts] == [4, 4, 4, 1, 0, 0, 0, 0]
    assert all(
        "".join(part[column] for part in parts) == unsplit[column]
        for column in ("prompt", "chosen", "rejected")
    )
    assert [
        text for part in parts for text in get_trained_spans(part, "rejected")
    ] == get_trained_spans(unsplit, "rejected")
