import re
from importlib import resources
from random import Random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from rowtide.llm.jobs import read_table
from rowtide.storage.scratch import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ids_of,
    random_text,
    read_stored_rows,
)
from tests.support.results import to_multiset, collect_rows


def run_stages(spark, df, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = df = stored(stage(spark, df, data_dir))
    return outputs


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    source_df = read_table(spark, small_dir, "documents")
    *filtered_dfs, pieces_df = run_stages(spark, source_df, small_dir).values()
    assert all(df.dtypes == source_df.dtypes for df in filtered_dfs)
    assert filtered_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    raw, non_toxic, stripped, deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in (source_df, *filtered_dfs)
    )

    label_rows = read_stored_rows(small_dir, "labels", "doc_id", "toxic")
    assert sum((key in non_toxic) != toxic for key, toxic in label_rows) > 0.97 * len(
        label_rows
    )
    assert non_toxic.items() < raw.items()
    assert any(len(text) < len(non_toxic[key]) for key, text in stripped.items())
    assert deduped.items() < stripped.items() and len(set(deduped.values())) == len(
        deduped
    )
    benchmark = [item for (item,) in read_stored_rows(small_dir, "benchmark", "text")]
    assert decontaminated == {
        k: t for k, t in deduped.items() if not any(item in t for item in benchmark)
    }
    token_counts = to_multiset(
        *((key, len(ids_of(text))) for key, text in decontaminated.items())
    )
    assert collect_rows(pieces_df.groupBy("doc_id").sum("length")) == token_counts
    assert collect_rows(corpus_pipeline.run(spark, small_dir)) == collect_rows(
        pieces_df
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS, -20),
            (None, None),
            *[(-1, random_text(Random(1), 20_000))] * 2,
        ],
    ],
    ids=["no rows", "odd rows"],
)
def test_clean_rows_pass_all_stages(spark, tiny_dir, rows):
    df = documents(spark, rows)
    outputs = run_stages(spark, df, tiny_dir)
    assert collect_rows(outputs["decontamination"]) == collect_rows(df)
    assert outputs["packing"].filter("piece = 0").count() == len(rows)


def test_rerun_resumes_from_failed_stage(
    spark, tiny_dir, small_dir, out_dir, monkeypatch, capsys
):
    def failing_stage(spark, df, data_dir):
        return df.filter("doc_id < 100 OR raise_error('disk full')")

    def patch_stages(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["lines", "packing"], stages))
        )

    patch_stages(corpus_pipeline.strip_repeated_lines, corpus_pipeline.pack)
    expected = collect_rows(corpus_pipeline.run(spark, tiny_dir))
    patch_stages(corpus_pipeline.strip_repeated_lines, failing_stage)
    with pytest.raises(PySparkException, match="disk full"):
        corpus_pipeline.main([tiny_dir, out_dir])

    patch_stages(failing_stage, corpus_pipeline.pack)
    corpus_pipeline.main([tiny_dir, out_dir])
    assert collect_rows(spark.read.parquet(f"{out_dir}/packing")) == expected
    assert f"packing: {expected.total()} rows" in capsys.readouterr().out
    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.main([small_dir, out_dir])


def test_readme_example_runs(spark, tiny_dir, out_dir):
    readme = resources.files("rowtide.llm").joinpath("README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data_dir": tiny_dir, "folder": out_dir}
    exec(example, namespace)
    texts = dict(read_stored_rows(tiny_dir, "documents", "doc_id", "text"))
    assert namespace["ids"].tolist() == ids_of(texts[0])
