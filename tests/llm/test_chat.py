from collections import defaultdict
from random import Random

import pytest

from rowtide.execution import create_small_dataframe
from rowtide.llm import jobs
from rowtide.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support.results import to_multiset, collect_rows

# All conversation turns in this module are synthetic test data.
MINIMAL_TEMPLATE = ChatTemplate("<", ">", "|")


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).repartition(3)


def brute_force_render(rows) -> dict[int, str]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        for conv_id, messages in conversations.items()
        if not any(
            other[: len(messages)] == messages
            and (len(other) > len(messages) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def concat_parts(df) -> dict[int, str]:
    texts = defaultdict(str)
    for row in df.sort("part").collect():
        texts[row.conv_id] += row.text
    return texts


def test_job_renders_maximal_conversations(spark, small_dir):
    rows = read_stored_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert concat_parts(jobs.format_chats(spark, small_dir)) == brute_force_render(rows)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_removes_prefixes_and_duplicates_regardless_of_turn_numbering(
    spark, turns_per_part
):
    rng, rows = Random(5), []
    for conv_id in range(300):
        turn_numbers = rng.sample(range(-3, 12), rng.randint(1, 5))
        rows += [
            (conv_id, turn, rng.choice("ua"), rng.choice("xy")) for turn in turn_numbers
        ]
    expected = brute_force_render(rows)
    result = format_conversations(
        turns(spark, rows + rows[:99]), turns_per_part=turns_per_part
    )
    assert 50 < len(expected) < 200
    assert concat_parts(result) == expected


def test_splits_by_turn_count_with_sparse_or_null_turn_numbers(spark):
    timestamped = [
        (1, 1_740_000_000_000 + 9000 * i, "user", f"at {i}") for i in range(5)
    ]
    unnumbered = [(2, None, "user", f"line {i}") for i in range(2500)]
    result = format_conversations(
        turns(spark, timestamped + unnumbered), MINIMAL_TEMPLATE
    )
    expected_sizes = to_multiset((1, 0, 5), (2, 0, 1024), (2, 1, 1024), (2, 2, 452))
    assert collect_rows(result.select("conv_id", "part", "n_turns")) == expected_sizes
    rendered_turns = concat_parts(result)[2].split("|")[:-1]
    assert sorted(rendered_turns) == sorted(f"<user>{text}" for *_, text in unnumbered)


def test_edge_case_turns_and_training_spans(spark):
    long_text = "é" * 100_000
    rows = [
        (1, None, None, "hi"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", long_text),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 4, "user", "b"),
        (3, 4, "user", "a"),
    ]
    rows += [(4, 0, "us", "era"), (None, 0, "user", "lost")]
    result = format_conversations(turns(spark, rows), MINIMAL_TEMPLATE)
    assert collect_rows(result.select("conv_id", "n_turns")) == to_multiset(
        (1, 3), (2, 2), (4, 1)
    )

    row = result.filter("conv_id = 1").first()
    assert row.text == f"<unknown>hi|<assistant>|<assistant>{long_text}|"
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "|",
        f"{long_text}|",
    ]
    assert format_conversations(turns(spark, [])).isEmpty()
