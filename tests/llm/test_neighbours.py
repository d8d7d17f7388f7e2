"""Tests for pairing each document with the next one, across ID distributions and partition counts."""

import random

import pytest
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from siteledger.llm.neighbours import compare_fingerprints, with_next_document
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, settings, tuples

RNG = random.Random(1)
TABLES = {
    "empty": [],
    "one row": [(7, "alone")],
    "null ids": [(None, text) for text in EDGE_CASE_TEXTS],
    "unique ids": list(enumerate(EDGE_CASE_TEXTS)),
    "repeated ids": [
        (RNG.choice([None, 5, 5, 5, 5, i]), f"text {RNG.randrange(50)}")
        for i in range(200)
    ],
}


@pytest.mark.parametrize("partitions", ["1", "9"])
@pytest.mark.parametrize("table", TABLES)
def test_pairs_each_row_with_next_regardless_of_input_order(spark, table, partitions):
    rows = TABLES[table]
    text_col = coalesce("text", lit(""))
    sorted_rows = tuples(
        make_documents_df(spark, rows).select("doc_id", xxhash64(text_col), text_col)
    )
    expected = sort_rows(
        (doc_id, text, sorted_rows[index - 1][2])
        for index, (doc_id, _, text) in enumerate(sorted_rows)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        documents_df = with_conflicting_columns(
            make_documents_df(spark, rows[::-1]),
            "next",
            "range",
            "place",
            "fingerprint",
        )
        paired_df = with_next_document(documents_df).withColumn(
            "next", col("next.text")
        )
        assert tuples(paired_df, "doc_id", "text", "next") == expected


def test_similarity_is_one_only_for_identical_texts(spark):
    paired_df = with_next_document(
        make_documents_df(
            spark, [(1, "the same words"), (2, "the same words"), (3, None)]
        )
    )
    similarities_df = compare_fingerprints(paired_df.withColumn("edited", lit("")))
    actual = tuples(
        similarities_df.select(
            "doc_id", "n_chars", col("near_edited") == 1, col("near_next") == 1
        )
    )
    assert actual == [(1, 14, False, False), (2, 14, False, True), (3, 0, True, False)]
