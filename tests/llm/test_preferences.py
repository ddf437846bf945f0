"""Tests for preference pair formatting. All chat turns are synthetic."""

from lendmart.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import collect_by_id

SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">")


def make_turns(spark, conversations: dict[int, list[str]]):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def get_masked_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt(spark):
    chosen = make_turns(
        spark, {1: ["hi", "yes", "😀?", "good 😀", "more", "<user:no>"]}
    )
    rejected = make_turns(spark, {1: ["hi", "yes", "😀?", "bad", "more"]})
    (row,) = format_preferences(chosen, rejected, MINIMAL_TEMPLATE).collect()
    assert (row.status, row.prompt_turns) == ("ok", 3)
    assert row.prompt == "<user:hi><assistant:yes><user:😀?>"
    assert row.chosen == "<assistant:good 😀><user:more><assistant:<user:no>>"
    assert row.rejected == "<assistant:bad><user:more>"
    assert get_masked_spans(row, "chosen") == ["good 😀>", "<user:no>>"]
    assert get_masked_spans(row, "rejected") == ["bad>"]


def test_status_reports_why_pair_is_unusable(spark):
    chosen = {1: ["a", "b"], 2: ["a"], 3: ["a", "b"], 4: ["a"], 6: ["a", "b"]}
    rejected = {1: ["a", "b"], 2: ["a", "b"], 3: ["a"], 5: ["a"], 6: ["z", "b"]}
    rows = collect_by_id(
        format_preferences(make_turns(spark, chosen), make_turns(spark, rejected)),
        "conv_id",
    )
    assert {i: (row.status, row.prompt_turns) for i, row in rows.items()} == {
        1: ("identical", 2),
        2: ("no_chosen", 1),
        3: ("no_rejected", 1),
        4: ("no_rejected", 0),
        5: ("no_chosen", 0),
        6: ("ok", 0),
    }
    assert rows[2].prompt == "<|im_start|>user\na<|im_end|>\n"


def test_handles_edge_case_and_empty_inputs(spark):
    long_text = "x" * 500_000
    shared_turns = [
        (1, None, None, None),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (None, 0, "", ""),
    ]
    chosen = spark.createDataFrame(
        [*shared_turns, *shared_turns, (1, 9, "assistant", long_text)], SCHEMA
    )
    rejected = spark.createDataFrame([*shared_turns, (1, 9, "assistant", None)], SCHEMA)
    chosen = chosen.selectExpr(
        "*", "1 AS side", "2 AS chosen", "3 AS fork", "4 AS message"
    )
    (row,) = format_preferences(chosen, rejected, MINIMAL_TEMPLATE).collect()
    assert row.prompt == "<unknown:><user:a><user:b>"
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        [long_text + ">"],
        [">"],
    )
    assert format_preferences(chosen.limit(0), rejected.limit(0)).collect() == []


def test_long_pair_is_split_into_parts(spark):
    texts = [str(i) for i in range(50)]
    pair_dfs = make_turns(spark, {1: texts}), make_turns(
        spark, {1: [*texts[:21], "other", *texts[22:40]]}
    )
    (unsplit_row,) = format_preferences(*pair_dfs).collect()
    parts = format_preferences(*pair_dfs, turns_per_part=8).orderBy("part").collect()
    assert [row.part for row in parts] == list(range(7))
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(row[column] for row in parts) == unsplit_row[column]
    assert sum(
        (get_masked_spans(row, "chosen") for row in parts), []
    ) == get_masked_spans(unsplit_row, "chosen")
