"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. See each stage's operator for how it handles nulls,
duplicate rows, empty tables and extra columns.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.chosen_path import ChosenPaths
from rowtide.llm.decontamination import Decontaminator
from rowtide.llm.jobs import build_packed_pieces, read_table
from rowtide.llm.line_chunks import remove_repeated_chunks
from rowtide.llm.near_duplicates import NearDuplicates
from rowtide.llm.stages import StageFolder
from rowtide.llm.toxicity import ToxicityTrainer
from rowtide.session import build_session
from rowtide.storage.scratch import ScratchSpace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows that score 0.5 or more.

    Null and empty texts count as non-toxic. If there are no toxic labels, all documents are kept.
    """
    texts, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityTrainer().fit(texts, labels).drop_toxic(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and recompute ``n_chars``.

    Documents emptied by this step are dropped. Those that were already null or empty are kept.
    """
    stripped = remove_repeated_chunks(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle similarity (threshold 0.8), keeping the lowest id.

    Documents with no words or no id are kept. Rows that share an id are kept or dropped together.
    """
    return NearDuplicates(ChosenPaths(threshold=0.8)).drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, verbatim or paraphrased."""
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces into sequences. Null text yields only the end token."""
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_output is not None:
            scratch.drop(previous_output)
        previous_output = docs
    return docs


def resume(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Like ``run``, but save each stage's output in ``out_dir`` and skip completed stages."""
    folder = StageFolder(spark, out_dir, sf_dir, [name for name, _ in STAGES])
    docs = read_table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in STAGES:
        if not folder.has(name):
            folder.write(name, stage(spark, docs, sf_dir))
        outputs[name] = docs = folder.read(name)
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out_dir", help="folder for each stage's table; give it again to resume"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, output in resume(spark, arguments.data_dir, arguments.out_dir).items():
        print(f"{name}: {output.count()} rows")


if __name__ == "__main__":
    main()
