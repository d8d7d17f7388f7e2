"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Each stage writes its output as Parquet for the next stage to read, so an interrupted run resumes after the last
completed stage. Every stage except the last preserves its input columns. The first stage drops null texts and texts
with no words, and the second drops duplicate rows. All stages accept an empty table.
Texts are never truncated, and extra columns are passed through regardless of their names.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, struct

from siteledger.llm.jaccard import drop_near_duplicates
from siteledger.llm.packing import pack_documents
from siteledger.llm.quality import drop_low_quality
from siteledger.llm.queries import PACKING_VOCABULARY, SEQUENCE_LENGTH
from siteledger.llm.repeats import remove_repeats
from siteledger.llm.secrets import redact_secrets, word_masker
from siteledger.llm.tables import read_documents
from siteledger.llm.tokens import vocabulary_path
from siteledger.session import build_session, new_scratch_folder
from siteledger.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop the ones it rejects."""
    return drop_low_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words.

    Removing a passage can remove the context that identifies a value as a password, so the next stage would miss it.
    To prevent this, secrets in affected documents are redacted here, before any words are removed.
    """
    wrapped_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeats(wrapped_df, before_cut=word_masker())
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return _refresh_char_count(
        retained_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and hard-to-guess passwords."""
    return _refresh_char_count(docs.withColumn("text", redact_secrets("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its token ids, sequence and offset."""
    return pack_documents(docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in a data directory and return the packed chunks.

    Each stage is written under its name in `output_dir`, which defaults to a new scratch directory. Stages already
    committed there are skipped, so use a new directory when the input changes.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not files.list_committed_dirs(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(
            f"{stage_dir}/{files.list_committed_dirs(spark, stage_dir)[0]}"
        )
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the rows of each stage")
    args = parser.parse_args()
    packed_df = run(build_session(), args.data, args.output)
    packed_df.agg(
        count_distinct("sequence_id").alias("sequences"),
        F.sum("length").alias("tokens"),
    ).show()


if __name__ == "__main__":
    main()
