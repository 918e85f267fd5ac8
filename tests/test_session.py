import pytest

from rowtide.execution import collect_at_most, map_concurrently
from rowtide.session import DEFAULTS, apply_defaults


def test_apply_defaults_preserves_user_settings(spark):
    session = spark.newSession()
    overrides = {"spark.sql.files.openCostInBytes": "1m"}
    for key, value in overrides.items():
        session.conf.set(key, value)
    apply_defaults(session)
    assert {key: session.conf.get(key) for key in DEFAULTS} == DEFAULTS | overrides
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "tables")) == 3
    with pytest.raises(ValueError, match="more than 3 tables"):
        collect_at_most(spark.range(4), 3, "tables")


def test_map_concurrently_processes_all_items_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, range(20), lambda x: results.append(1 / x))
    assert len(results) == 19
