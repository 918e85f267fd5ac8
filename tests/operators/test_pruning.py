import os

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.operators.pruning import prune_older_files
from tests.support.results import collect_rows


def test_pruning_preserves_rows_regardless_of_file_modification_times(spark, tmp_path):
    for index, mtime in enumerate([3, 1, 2, 2]):
        path = tmp_path / f"{index}.parquet"
        pq.write_table(pa.table({"n": [index]}), path)
        os.utime(path, (mtime, mtime))
    for condition in ("n >= 0", "n = 0", "n = 2", "n > 9"):
        df = spark.read.parquet(str(tmp_path)).filter(condition)
        assert collect_rows(prune_older_files(df)) == collect_rows(df)


def test_pruning_is_a_noop_without_input_files(spark):
    df = spark.range(3)
    assert prune_older_files(df) is df
