import pytest

from rowtide.execution import create_small_dataframe
from rowtide.operators import change_table
from rowtide.operators.change_table import LogPosition
from tests.support.records import ITEMS
from tests.support.results import to_multiset, collect_rows

NATIVE_SCHEMA = (
    "`__$start_lsn` binary, `__$seqval` binary, `__$operation` int, `__$command_id` int, "
    "`__$update_mask` binary, id bigint, label string"
)


def text(lsn: int) -> str:
    return f"00000000:00000000:{lsn:04x}"


@pytest.fixture(scope="module")
def rows(spark):
    changes = [
        (0x7F, 1, 2, "new"),
        (0x80, 1, 3, "new"),
        (0x80, 1, 4, "newer"),
        (0x80, 1, 4, "newer"),
        (0x80, 2, 3, "lone"),
        (0x81, 1, 9, "odd"),
        (0x100, 1, 1, "newer"),
    ]
    native_rows = [
        (commit_lsn.to_bytes(10), seqval.to_bytes(10), op_code, 1, b"\x02", 1, label)
        for commit_lsn, seqval, op_code, label in changes
    ]
    return change_table.rename_native_columns(
        create_small_dataframe(spark, native_rows, NATIVE_SCHEMA)
    )


def test_pairs_change_images_into_events_and_flags_invalid_rows(rows):
    paired_df = change_table.pair_change_images(rows, ITEMS).select(
        "op", "before.label", "after.label", "reason"
    )
    assert collect_rows(paired_df) == to_multiset(
        ("c", None, "new", None),
        ("u", "new", "newer", None),
        ("d", "newer", None, None),
        (None, "lone", None, "unpaired"),
        (None, None, "odd", "unknown_op_code"),
    )


def test_lsn_range_is_inclusive_and_compares_unsigned_bytes(rows):
    assert change_table.filter_lsn_range(rows, text(0x7F), text(0x81)).count() == 6
    assert change_table.filter_lsn_range(rows, to_lsn=text(0x7F)).count() == 1
    assert change_table.filter_lsn_range(rows).count() == 7


def test_rejects_reversed_lsn_range(rows):
    with pytest.raises(ValueError, match="is above"):
        change_table.filter_lsn_range(rows, text(0x80), text(0x7F))


@pytest.mark.parametrize(
    ("position", "following"),
    [
        (LogPosition(), 7),
        (LogPosition(text(0x80)), 6),
        (LogPosition(text(0x80), text(1)), 3),
    ],
)
def test_filter_after_position_is_exclusive(rows, position, following):
    assert change_table.filter_after_position(rows, position).count() == following


def test_no_rows_remain_after_max_position(rows):
    max_position = change_table.get_max_position(rows)
    assert max_position == LogPosition(text(0x100), text(1))
    assert (
        change_table.get_max_position(
            change_table.filter_after_position(rows, max_position)
        )
        is None
    )
