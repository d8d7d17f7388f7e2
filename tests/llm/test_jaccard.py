"""Tests for the Jaccard similarity join, using an all-pairs comparison of shingle sets as the reference."""

import random

import numpy as np
import pytest

from siteledger.llm import buckets
from siteledger.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_clusters,
    min_required_matches,
    filter_candidate_pairs,
)
from siteledger.llm.queries import near_copy_classes
from tests.llm.brute_force import jaccard, cluster_linked_items
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import read_input_rows, get_test_data_dir, tuples


def generate_near_duplicates() -> list[str | None]:
    """Generate variants on both sides of the threshold, a chain, a large cluster and texts sharing a long prefix."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "four words are few",
        "four  words\nare few",
        "Four words are few",
    ]
    for _ in range(25):
        original = generate_text(rng, 150)
        texts += [
            replace_random_words(original, rng, n_edits)
            for n_edits in (0, 0, 1, 2, 3, 4, 6)
        ]
    chain_text, cluster_template, prefix = (
        generate_text(rng, 100),
        generate_text(rng, 120),
        generate_text(rng, 5_000),
    )
    texts += [chain_text := replace_random_words(chain_text, rng, 1) for _ in range(30)]
    texts += [
        replace_random_words(cluster_template, rng, rng.randrange(3))
        for _ in range(120)
    ]
    texts += [prefix, f"{prefix} the end", f"{prefix} {generate_text(rng, 3_000)}"]
    numbers = list(map(str, range(14)))
    texts += [" ".join(numbers[:length]) for length in (14, 12, 11)]
    return rng.sample(texts, len(texts))


def expected_clusters(
    texts, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    clusters = cluster_linked_items(
        texts, lambda a, b: jaccard(a, b, shingle_size) >= threshold
    )
    return [
        (doc_id, cluster_id, n_links, doc_id == cluster_id)
        for doc_id, cluster_id, n_links in clusters
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    assert tuples(
        jaccard_clusters(
            make_documents_df(spark, enumerate(generate_near_duplicates()))
        )
    ) == expected_clusters(generate_near_duplicates())


def test_tiles_skewed_buckets_without_missing_or_duplicate_links(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 16)
    settings = JaccardSettings(shingle_words=3, threshold=0.9)
    clusters_df = jaccard_clusters(
        make_documents_df(spark, enumerate(generate_near_duplicates())), settings
    )
    assert tuples(clusters_df) == expected_clusters(generate_near_duplicates(), 0.9, 3)


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng, tile_row_counts = random.Random(4), []
    template = generate_text(rng, 150)
    texts = [
        *(replace_random_words(template, rng, 1) for _ in range(10_000)),
        f"{template} {generate_text(rng, 20)}",
        generate_text(rng, 150),
    ]

    def record_tile_row_count(*args, original_fn=buckets.deal_into_tiles):
        tiles_df = original_fn(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(buckets, "deal_into_tiles", record_tile_row_count)
    clusters_df = jaccard_clusters(make_documents_df(spark, enumerate(texts)))
    assert tuples(clusters_df.groupBy("class_id", "n_links").count()) == [
        (0, 10_000, 10_001),
        (10_001, 0, 1),
    ]
    assert tile_row_counts[0] < 5 * len(texts)


def test_query_matches_brute_force(spark):
    texts = [
        row["text"]
        for row in read_input_rows(get_test_data_dir("sf0.001"), "documents")
    ]
    assert tuples(
        near_copy_classes(spark, get_test_data_dir("sf0.001"))
    ) == expected_clusters(texts)


@pytest.mark.parametrize("compared", [32, 160])
def test_posterior_crosses_tolerance_at_pruning_bound(compared):
    similarities = np.linspace(0, 1, 200_001)

    def compute_tail_probability(matches: int) -> float:
        likelihoods = similarities**matches * (1 - similarities) ** (compared - matches)
        return likelihoods[similarities >= 0.8].sum() / likelihoods.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-6)
    assert (
        compute_tail_probability(min_matches - 1)
        < 1e-6
        <= compute_tail_probability(min_matches)
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    settings = JaccardSettings()
    rng = np.random.default_rng(2)
    similarities = np.repeat([1, 0.8, 0.4], [1, 5_000, 5_000])
    signatures = (
        rng.random((len(similarities), len(settings.permutations)))
        > similarities[:, None]
    )
    candidate_indices = np.arange(len(similarities))
    assert filter_candidate_pairs(
        signatures, 0 * candidate_indices, candidate_indices, settings
    ).tolist() == list(range(5_001))


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (generate_text(rng, 60) for _ in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, None),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "kept", "digest", "node", "first"
    )
    assert tuples(jaccard_clusters(documents_df)) == [
        (None, None, 0, True),
        (None, 4, 1, False),
        (4, 4, 1, True),
        (7, 7, 0, True),
        *[(7, 7, 1, True)] * 2,
        (8, 8, 0, True),
    ]
    expected_df = documents_df.filter("doc_id IS NOT NULL OR text IS NULL").distinct()
    assert tuples(drop_near_duplicates(documents_df)) == tuples(expected_df)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert tuples(drop_near_duplicates(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardSettings(threshold=0)
