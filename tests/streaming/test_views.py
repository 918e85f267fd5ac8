from rowtide.plans.tables import ColumnSpec
from rowtide.streaming.views import ForeignKeyLink, LiveTotals, DenormalizedView
from tests.support.records import ITEMS, KEY_COLUMN, make_envelope, item, table
from tests.support.results import to_multiset, collect_rows

MOVES = table(
    KEY_COLUMN,
    ColumnSpec("origin", "bigint"),
    ColumnSpec("destination", "bigint"),
    ColumnSpec("units", "int"),
    name="moves",
)


def move(op, *values, ts=1):
    row_image = dict(zip(MOVES.names, values, strict=False))
    return make_envelope(op, **{"before" if op == "d" else "after": row_image}, ts=ts)


def test_totals_reflect_group_key_changes_and_deletes(broker, out_dir):
    aggregation = LiveTotals(broker.topics.stream(), MOVES, "origin", "units", out_dir)
    broker.send(
        move("c", 1, 10, 0, 5),
        move("c", 2, 10, 0, 7),
        move("c", 3, 20, 0, 1),
        spec=MOVES,
    )
    aggregation.job.catch_up()
    assert collect_rows(aggregation.totals.read()) == to_multiset(
        (10, 2, 12), (20, 1, 1)
    )

    stale_event = move("u", 1, 30, 0, 9, ts=0)
    broker.send(
        stale_event, move("u", 2, None, 0, None, ts=2), move("d", 3, ts=2), spec=MOVES
    )
    aggregation.job.catch_up()
    assert collect_rows(aggregation.totals.read()) == to_multiset(
        (10, 1, 5), (None, 1, 0)
    )


def test_view_with_two_foreign_keys_to_same_parent_reflects_parent_changes(
    broker, out_dir
):
    links = [
        ForeignKeyLink(join_key, ITEMS, {"label": f"{join_key}_label"})
        for join_key in ("origin", "destination")
    ]
    view = DenormalizedView(broker.topics.stream(), MOVES, links, out_dir)

    def refresh_and_collect_labels():
        view.job.catch_up()
        return collect_rows(
            view.read().select("id", "origin_label", "destination_label")
        )

    broker.send(move("c", 1, 10, 20), move("c", 2, 20, None), spec=MOVES)
    assert refresh_and_collect_labels() == to_multiset((1, None, None), (2, None, None))
    broker.send(item("c", 10, "a"), item("c", 20, "b"))
    assert refresh_and_collect_labels() == to_multiset((1, "a", "b"), (2, "b", None))
    broker.send(item("d", 10, ts=2), item("u", 20, "c", ts=2))
    assert refresh_and_collect_labels() == to_multiset((1, None, "c"), (2, "c", None))


def test_parent_update_rewrites_no_rows_when_projected_columns_are_unchanged(
    broker, out_dir
):
    links = [ForeignKeyLink("origin", ITEMS, {"label": "origin_label"})]
    view = DenormalizedView(broker.topics.stream(), MOVES, links, out_dir)

    def apply_and_count_written_rows(*changes):
        broker.send(*changes)
        view.job.catch_up()
        version = view.rows.table.current()
        return version.read(version.segments[-1:]).count()

    broker.send(*(move("c", key, key % 2) for key in range(20)), spec=MOVES)
    assert apply_and_count_written_rows(item("c", 0, "a"), item("c", 1, "b")) == 20
    assert (
        apply_and_count_written_rows(item("u", 0, "x", ts=2), item("u", 0, "a", ts=3))
        == 0
    )
    assert apply_and_count_written_rows(item("u", 1, "c", ts=4)) == 10
