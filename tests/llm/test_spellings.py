"""Tests for spelling variants, checked against a brute-force edit search. Words are synthetic, many deliberately misspelt."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteledger.llm import spellings
from siteledger.llm.edit_scan import scan_sorted_lists
from siteledger.llm.queries import spelling_variants
from siteledger.llm.spellings import build_candidate_lists, group_spellings
from tests.brute_force import edit_distance
from tests.llm.brute_force import extract_alpha_tokens, group_spelling_variants
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, write_documents
from tests.support import assert_same_rows, make_df, read_input_rows, get_test_data_dir


def make_vocabulary_df(spark, rows):
    words = [word for word, _ in rows]
    counts = [n for _, n in rows]
    return make_df(
        spark, word=pa.array(words, pa.string()), n=pa.array(counts, pa.int64())
    )


def test_scan_matches_brute_force_edit_distance():
    rng = random.Random(1)
    word_lists = [
        sorted({"".join(rng.choices("a\0é𐐨", k=k + n % 2)) for n in range(150)})
        for k in range(1, 7)
    ]
    words = [word for word_list in word_lists for word in word_list]
    list_ids = [
        list_id for list_id, word_list in enumerate(word_lists) for _ in word_list
    ]
    result = scan_sorted_lists(words, np.diff(list_ids, prepend=-1) > 0)
    candidate_pairs = (
        pair
        for pair in itertools.combinations(range(len(words)), 2)
        if list_ids[pair[0]] == list_ids[pair[1]]
    )
    expected = [
        (a, b) for a, b in candidate_pairs if edit_distance(words[a], words[b]) == 1
    ]
    assert sorted(zip(result.earlier, result.later)) == expected


def test_row_reuse_and_pruning_bound_cost_per_word_by_alphabet_not_list_size():
    rng = random.Random(2)
    alphabet = "abcdefgh"
    length = 10
    words = sorted({"".join(rng.choices(alphabet, k=length)) for _ in range(12_000)})
    rows_per_word = scan_sorted_lists(
        words, np.arange(len(words)) == 0
    ).rows_computed / len(words)
    assert rows_per_word < length * len(alphabet) ** 2


@pytest.mark.parametrize("longest_list", [512, 6])
def test_dense_vocabulary_grouping_matches_brute_force(
    spark, as_on_a_cluster, monkeypatch, longest_list
):
    monkeypatch.setattr(spellings, "LONGEST_LIST", longest_list)
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abÉ", k=rng.randint(1, 9))): 10 ** rng.randrange(5)
        for _ in range(4_000)
    }
    assert_same_rows(
        group_spellings(make_vocabulary_df(spark, counts.items())),
        group_spelling_variants(counts),
    )


def test_words_with_long_common_prefix_are_split_across_candidate_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(spellings, "LONGEST_LIST", 50)
    rows = [
        ("commonstem" + "".join(suffix), 2)
        for suffix in itertools.product("abcdefg", repeat=4)
    ]
    assert (
        build_candidate_lists(make_vocabulary_df(spark, rows), 1)
        .groupBy("list")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 50
    )


def test_handles_long_variant_chains_ties_and_edge_case_rows(spark):
    chain = {"z" * length: 10**length for length in range(1, 12)}
    counts = {
        **chain,
        "tie": 3,
        "tia": 30,
        "tiÀ": 30,
        "almost": 3,
        "almoss": 29,
        "x" * 3_000: 1,
        "x" * 3_001: 10,
    }
    rows = [
        *counts.items(),
        ("twice", 1),
        ("twice", 9),
        ("twine", 1),
        (None, 5),
        ("", 50),
        ("tio", None),
        ("tiu", 0),
    ]
    vocabulary_df = with_conflicting_columns(
        make_vocabulary_df(spark, rows), "form", "root", "list", "length", "n_near"
    )
    assert_same_rows(
        group_spellings(vocabulary_df),
        group_spelling_variants({**counts, "twice": 10, "twine": 1}),
    )
    assert group_spellings(make_vocabulary_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_edge_cases_and_sample_data(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ÉCOLIERS Écoliers écoliers×2 " * 10,
        "Écolier-écoliers'Écolier",
    ]
    for data_dir in (write_documents(tmp_path, texts), get_test_data_dir("sf0.001")):
        counts = Counter(
            token
            for row in read_input_rows(data_dir, "documents")
            for token in extract_alpha_tokens(row["text"])
        )
        filtered_counts = {
            word: n for word, n in counts.items() if len(word) >= 7 and n >= 2
        }
        assert_same_rows(
            spelling_variants(spark, data_dir), group_spelling_variants(filtered_counts)
        )
