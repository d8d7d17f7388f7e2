"""Queries that run each corpus operator on a full table in a data directory, with checksums for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from siteledger.llm.byte_bpe import ByteBpe
from siteledger.llm.chat import format_conversations
from siteledger.llm.embeddings import embedding_components
from siteledger.llm.fingerprints import fingerprint
from siteledger.llm.hard_negatives import mine_hard_negatives
from siteledger.llm.jaccard import jaccard_clusters
from siteledger.llm.packing import pack
from siteledger.llm.quality import with_quality
from siteledger.llm.repeats import remove_repeats
from siteledger.llm.sharding import assign_shards, text_group_key, text_size
from siteledger.llm.spellings import count_words, explode_words, group_spellings
from siteledger.llm.tables import read_conversations, read_documents, read_embeddings
from siteledger.llm.token_files import read_token_files, write_token_files
from siteledger.llm.tokens import token_count, token_ids, token_pieces, vocabulary_path
from siteledger.session import new_scratch_folder

SEQUENCE_LENGTH = 2048
SHARDS = 8

# Shorter words are too often within edit distance 1 of another valid word.
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2

# Vocabulary file names, relative to TOKENIZER_DIR.
PACKING_VOCABULARY = "word_bpe_49k.json"
FILE_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartile fingerprint of each document."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return the position of each chunk."""
    chunks_df = token_pieces(
        read_documents(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        SEQUENCE_LENGTH,
    )
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    `grown_shard`, a document's shard after one more is added, is null because size-balanced assignments are not stable.
    """
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        text_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        text_group_key("text").alias("group"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(metadata_df, SHARDS, "size", "group")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    temp_dir = new_scratch_folder(spark, "tokens")
    ids = token_ids("text", vocabulary_path(FILE_VOCABULARY))
    write_token_files(
        read_documents(spark, data_dir).select("doc_id", ids.alias("ids")),
        temp_dir,
        id_bytes=2,
    )
    tokens_df = read_token_files(spark, temp_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the same corpus, and flag the ones to keep."""
    return with_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality_score", "kept"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its edge count."""
    return jaccard_clusters(read_documents(spark, data_dir))


def encoding_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash both the token ids and the decoded bytes."""
    round_trip = ByteBpe(vocabulary_path(MULTILINGUAL_RANKS)).round_trip("text")
    round_trip_df = read_documents(spark, data_dir).select(
        "doc_id", round_trip.alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a hash of the remaining words."""
    deduped_df = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component of near duplicates within its label, and its edge count."""
    return embedding_components(read_embeddings(spark, data_dir))


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchor_stride: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using ids divisible by `anchor_stride` as anchors."""
    return mine_hard_negatives(
        read_embeddings(spark, data_dir), col("vec_id") % anchor_stride == 0
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word in the corpus to a much more frequent word that may be its correct spelling."""
    words_df = explode_words(read_documents(spark, data_dir), MIN_WORD_LENGTH)
    return group_spellings(count_words(words_df, MIN_WORD_LENGTH, MIN_WORD_COUNT))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the assistant turn spans as its loss mask."""
    return format_conversations(read_conversations(spark, data_dir))
