"""Tests for the Bloom filter used to prefilter join inputs."""

import pytest

from siteledger.llm import prefilter
from tests.support import tuples


@pytest.mark.parametrize(
    "most_words, most_passing", [(prefilter.MOST_WORDS, 1_200), (2, 10_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(prefilter, "MOST_WORDS", most_words)
    input_df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)
    candidates, rejected = map(
        tuples, prefilter.split_by_bloom_filter(input_df, keys_df, "id")
    )
    assert set(tuples(keys_df)) <= set(candidates) and len(candidates) <= most_passing
    assert sorted(candidates + rejected) == tuples(input_df)
