"""Pure Python reference implementation for validating the distributed merges."""

CHANGE_SCHEMA = "id bigint, label string, _op string"


def merge_row_by_row(rows, changes):
    for key, label, op in changes:
        if op == "d":
            rows = [row for row in rows if row[0] != key]
        elif any(row[0] == key for row in rows):
            rows = [(key, label) if row[0] == key else row for row in rows]
        else:
            rows = [*rows, (key, label)]
    return rows
