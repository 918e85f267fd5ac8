"""Job entry points that run the operators over a directory of Parquet tables.

Each job takes a Spark session and ``data_dir`` and processes its input tables in full. Jobs that
write files also take ``out_dir``, which defaults to a new directory in shared cluster storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.chat import format_conversations
from rowtide.llm.chosen_path import ChosenPaths
from rowtide.llm.decontamination import Decontaminator
from rowtide.llm.encoding import vocabulary_path
from rowtide.llm.line_chunks import remove_repeated_chunks
from rowtide.llm.near_duplicates import NearDuplicates
from rowtide.llm.packing import pack_documents
from rowtide.llm.token_counts import UnigramModel, count_tokens
from rowtide.llm.token_store import write_token_store
from rowtide.llm.toxicity import ToxicityTrainer
from rowtide.llm.vector_duplicates import VectorDuplicates
from rowtide.llm.warc import read_archives, write_archives
from rowtide.session import apply_defaults
from rowtide.storage.scratch import new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to a token store and return their metadata, read back via the index."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        out_dir or new_run_folder(spark, "tokens"),
        vocabulary_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", checksum, "shard"
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, then read them back and return each record's metadata."""
    archive_dir = out_dir or new_run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed document pieces with their positions, token ids and a checksum of the ids."""
    path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(documents, path, END_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the items it matches."""
    documents = read_table(spark, data_dir, "documents")
    leaks = Decontaminator().leaks(documents, read_table(spark, data_dir, "benchmark"))
    match_ratio = F.col("matched_words") / F.col("item_words")
    return (
        documents.select("doc_id")
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("item_words") > 0).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.zeroifnull(F.max(match_ratio)).alias("matched_share"),
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    deduplicator = NearDuplicates(ChosenPaths(threshold=0.85))
    return deduplicator.components(read_table(spark, data_dir, "documents"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return VectorDuplicates(threshold=0.93).components(
        read_table(spark, data_dir, "embeddings")
    )


def strip_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across documents, keeping the first occurrence."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_chunks(
        documents.select("doc_id", "text", F.length("text").alias("chars_before"))
    )
    removed_chars = F.zeroifnull(F.col("chars_before") - F.length("text")).cast("long")
    return deduplicated.select("doc_id", "text", removed_chars.alias("removed_chars"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% holdout, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return (
        ToxicityTrainer()
        .fit(documents, train_labels)
        .score(documents)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def count_unigram_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using a unigram model built from the SentencePiece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
