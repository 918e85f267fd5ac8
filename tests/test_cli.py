import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.cli import main
from rowtide.config import ReplicationConfig
from rowtide.jobs import all_jobs
from rowtide.jobs.tables import CUSTOMERS, ORDERS
from rowtide.sources.topics import KafkaTopics
from tests.support.records import item
from tests.support.results import to_multiset, collect_rows

REPO_ROOT = Path(__file__).parents[1]
EXAMPLE_CONFIG = REPO_ROOT / "examples" / "replication.toml"


@pytest.fixture
def config(broker, tmp_path, out_dir) -> Path:
    path = tmp_path / "replication.toml"
    path.write_text(f"""
        folder = "{out_dir}"
        server = "lab"
        default_db = "store"
        order = "log"
        cut_text = true
        source = {{ path = "{broker.folder}" }}

        [tables."dbo.items"]
        id = {{ type_name = "bigint", key = true }}
        label = {{ type_name = "varchar", size = 3 }}
        """)
    return path


def test_jobs_command_lists_all_jobs_with_parameters(capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    assert all(name in output for name in all_jobs())
    assert "busiest_keys [top=20]" in output


def test_run_command_accepts_parameters_and_saves_result(spark, tiny_dir, out_dir):
    main(["run", "busiest_keys", tiny_dir, "top=2", "--save", out_dir])
    assert set(collect_rows(spark.read.parquet(out_dir).select("rank_no"))) == {
        (1,),
        (2,),
    }


def test_replication_from_config_end_to_end(spark, broker, config, tmp_path, capsys):
    broker.send(item("r", 1, "first"), item("r", 2, "second"))
    main(["replicate", str(config), "--once"])
    broker.send(item("d", 2, ts=2))
    main(["replicate", str(config), "--once", "--replay", "dbo.items"])

    main(["compact", str(config)])
    assert len(capsys.readouterr().out.splitlines()) == 2
    main(["counts", str(config)])
    assert "|store.dbo.items|3|0|1|" in capsys.readouterr().out.replace(" ", "")
    main(["export", str(config), "dbo.items", str(tmp_path / "export")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "export"))) == to_multiset(
        (1, "fir")
    )


def test_status_reflects_pause_and_resume_commands(broker, config, capsys):
    def get_status_after(*command):
        main([command[0], str(config), *command[1:]])
        main(["replicate", str(config), "--once"])
        main(["status", str(config)])
        return capsys.readouterr().out

    broker.send(item("r", 1, "first"))
    main(["add", str(config)])
    assert "store.dbo.items: paused, 0 of 1 flushes" in get_status_after(
        "pause", "dbo.items"
    )
    assert "1 of 1 flushes" in get_status_after("resume", "dbo.items")


def test_second_process_can_pause_running_table_and_read_status(spark, broker, config):
    def run_in_subprocess(command, *args):
        argv = [
            sys.executable,
            "-m",
            "rowtide",
            "--master",
            "local[1]",
            command,
            config,
            *args,
        ]
        return subprocess.check_output(argv, cwd=REPO_ROOT, text=True, timeout=120)

    broker.send(item("r", 1, "first"))
    replication = ReplicationConfig.load(config).replication(spark)
    replication.catch_up()
    try:
        replication.resume()
        run_in_subprocess("pause", "dbo.items")
        replication.resume()
        assert "store.dbo.items: paused, 1 of 1 flushes" in run_in_subprocess("status")
    finally:
        replication.stop()


def test_changing_event_order_requires_resync(spark, broker, config, tmp_path):
    broker.send(
        item("u", 1, "new", ts=2, processed=3), item("u", 1, "old", ts=1, processed=4)
    )
    main(["replicate", str(config), "--once"])
    config.write_text(config.read_text().replace('"log"', '"processing_time"'))
    broker.send(item("c", 2, "two"))
    with pytest.raises(StreamingQueryException, match="another order"):
        main(["replicate", str(config), "--once"])

    main(["resync", str(config), "dbo.items"])
    main(["replicate", str(config), "--once"])
    main(["export", str(config), "dbo.items", str(tmp_path / "export")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "export"))) == to_multiset(
        (1, "old"), (2, "two")
    )


@pytest.mark.parametrize(
    ("right", "wrong", "message"),
    [
        ("key = true", "key = false", "no key columns are known for store.dbo.items"),
        ("size", "length", "unknown setting"),
        ('"log"', '"random"', "order must be one of"),
        ("[tables", "tables", "cannot read"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(
    config, capsys, right, wrong, message
):
    config.write_text(config.read_text().replace(right, wrong))
    with pytest.raises(SystemExit):
        main(["counts", str(config)])
    assert message in capsys.readouterr().err


def test_example_config_is_valid(spark, tiny_dir):
    example = replace(
        ReplicationConfig.load(EXAMPLE_CONFIG),
        catalog=f"{tiny_dir}/source_columns.parquet",
    )
    customers, orders, parcels = example.specs(spark)
    assert (customers.schema, orders.schema) == (CUSTOMERS.schema, ORDERS.schema)
    assert parcels.key_names == ["order_id", "parcel_no"]
    assert isinstance(example.topics(spark), KafkaTopics)
