"""Tests for the weakly supervised quality classifier against held-out labels. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pytest
import xxhash

from siteledger.llm.heuristics import BAD, GOOD, HEURISTICS, Profile
from siteledger.llm.label_model import fit_label_model
from siteledger.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    drop_low_quality,
    train_quality_model,
    with_quality,
)
from siteledger.llm.queries import quality_scores
from siteledger.llm.tables import read_documents
from siteledger.llm.words import generate_hash_multipliers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_input_rows, get_test_data_dir, tuples

WORDS = generate_words(random.Random(1), 200)
LOW_QUALITY_TEXTS = {
    "plain_words": " ".join(f"{word}42x" for word in WORDS),
    "symbols": " | ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "function_words": " ".join(word for word in WORDS if len(word) > 5),
    "variety": " ".join(WORDS[:10] * 20),
    "stutter": " buy ".join(WORDS),
    "sentences": " ".join(word.strip(".") for word in WORDS),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        read_documents(spark, get_test_data_dir("sf0.01")), sample_size=600
    )


def retention_rate(scored, data_dir: str, quality: int) -> float:
    is_kept_by_doc_id = dict(tuples(scored, "doc_id", "kept"))
    return mean(
        is_kept_by_doc_id[label["doc_id"]]
        for label in read_input_rows(data_dir, "labels")
        if label["quality"] == quality
    )


@pytest.mark.parametrize(
    "heuristic", HEURISTICS, ids=lambda heuristic: heuristic.__name__
)
def test_heuristic_flags_low_quality_text_but_not_prose(heuristic):
    assert heuristic(Profile(LOW_QUALITY_TEXTS[heuristic.__name__].encode())) == BAD
    assert heuristic(Profile(" ".join(WORDS).encode())) != BAD


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.6, 0.55])
    true_labels = rng.choice([GOOD, BAD], (50_000, 1), p=[0.7, 0.3])
    shape = (len(true_labels), len(accuracies))
    votes = np.where(rng.random(shape) < accuracies, true_labels, -true_labels) * (
        rng.random(shape) < 0.7
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels.ravel() == GOOD
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_model_classifies_unseen_documents(spark, model):
    data_dir = get_test_data_dir("sf0.1")
    scored = (
        with_quality(read_documents(spark, data_dir), model)
        .select("doc_id", "kept")
        .toArrow()
    )
    assert (
        retention_rate(scored, data_dir, 1) > 0.98
        and retention_rate(scored, data_dir, 0) < 0.1
    )


def test_query_trains_on_input_documents(spark):
    scored = quality_scores(spark, get_test_data_dir("sf0.01")).toArrow()
    assert (
        retention_rate(scored, get_test_data_dir("sf0.01"), 1) > 0.98
        and retention_rate(scored, get_test_data_dir("sf0.01"), 0) < 0.1
    )


def test_retains_entire_clean_corpus_regardless_of_partitioning(spark):
    rng = random.Random(3)
    documents_df = make_documents_df(
        spark,
        enumerate(generate_text(rng, rng.choice([3, 30, 300])) for _ in range(200)),
    )
    scored = [
        tuples(with_quality(documents_df.repartition(n_partitions)).drop("text"))
        for n_partitions in (1, 4)
    ]
    assert scored[0] == scored[1] and all(is_kept for *_, is_kept in scored[0])


def test_long_text_is_not_truncated(spark, model):
    prefix = generate_text(random.Random(4), 5_000)
    documents_df = make_documents_df(
        spark, [(1, prefix), (2, prefix + LOW_QUALITY_TEXTS["symbols"].upper() * 300)]
    )
    assert tuples(drop_low_quality(documents_df, model), "doc_id") == [(1,)]


def test_handles_edge_case_and_duplicate_rows_and_conflicting_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, " ".join(WORDS))] * 2]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "votes", "label", "features"
    )
    scored = with_quality(documents_df).toArrow()
    passthrough_df = documents_df.drop("kept")
    assert tuples(scored, *passthrough_df.columns) == tuples(passthrough_df)
    assert tuples(scored, "doc_id", "kept")[:5] == [
        (None, True),
        (None, True),
        (0, False),
        (1, False),
        (2, False),
    ]


def test_training_on_empty_input_returns_neutral_model(spark):
    neutral_model = train_quality_model(make_documents_df(spark, []))
    assert tuples(with_quality(make_documents_df(spark, []), neutral_model)) == []
    assert tuples(
        with_quality(make_documents_df(spark, [(1, "word")]), neutral_model),
        "quality_score",
    ) == [(0.5,)]


def test_save_and_load_preserve_model_parameters(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert np.array_equal(loaded.weights, model.weights)
    assert np.array_equal(loaded.label_model.accuracies, model.label_model.accuracies)


def test_em_on_aggregated_vote_patterns_matches_per_document_em():
    rng = random.Random(5)
    true_labels = rng.choices([1, -1], [7, 3], k=200)
    votes = [
        tuple(
            true_label * rng.choices([1, 0, -1], [correct_weight, 3, 1])[0]
            for correct_weight in (9, 5, 3, 2)
        )
        for true_label in true_labels
    ]
    posteriors = [1 / (1 + 4.0 ** -sum(row)) for row in votes]
    for _ in range(500):
        class_counts, vote_counts = Counter({1: 10, -1: 10}), Counter()
        for row, posterior in zip(votes, posteriors):
            for label, weight in ((1, posterior), (-1, 1 - posterior)):
                class_counts[label] += weight
                vote_counts.update(
                    {(label, voter, vote): weight for voter, vote in enumerate(row)}
                )

        def compute_likelihood(row: tuple[int, ...], label: int) -> float:
            smoothed_counts = (
                vote_counts[label, voter, vote] + (4 if vote == label else 1)
                for voter, vote in enumerate(row)
                if vote
            )
            return class_counts[label] * math.prod(
                count / class_counts[label] for count in smoothed_counts
            )

        posteriors = [
            compute_likelihood(row, 1)
            / (compute_likelihood(row, 1) + compute_likelihood(row, -1))
            for row in votes
        ]
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.posterior(np.array(votes)) == pytest.approx(posteriors, abs=1e-6)


def test_scores_match_reference_weighted_feature_sum(spark):
    weights = np.random.default_rng(1).normal(0, 0.5, 2**FEATURE_BITS)
    salts = generate_hash_multipliers(4, "feature families")

    def compute_reference_score(text: str) -> float:
        words = text.lower().split()
        word_shapes = re.sub(
            "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", text))
        ).split()
        bigram_counts = Counter(pairwise(words))
        repetitions = [
            power
            for bigram in pairwise(words)
            for power in range(2, bigram_counts[bigram].bit_length() + 1) or [1]
        ]
        hashed = (
            [xxhash.xxh3_64_intdigest(word.encode()) for word in family]
            for family in (words, word_shapes)
        )
        feature_families = zip(
            [*hashed, repetitions, [1] * (len(words) + 20)], salts.tolist()
        )
        feature_counts = Counter(
            item * salt % 2**64 >> 64 - FEATURE_BITS
            for family, salt in feature_families
            for item in family
        )
        logit = sum(
            weights[feature] * math.sqrt(count / (len(words) + 20))
            for feature, count in feature_counts.items()
        )
        return 1 / (1 + math.exp(-logit))

    texts = [
        " ".join(WORDS),
        "Once",
        "No 1, no 22. " * 9,
        LOW_QUALITY_TEXTS["shouting"],
        LOW_QUALITY_TEXTS["symbols"],
    ]
    scored_df = with_quality(
        make_documents_df(spark, enumerate(texts)), QualityModel(weights, None)
    )
    scores = [score for _, score in tuples(scored_df, "doc_id", "quality_score")]
    assert scores == pytest.approx([compute_reference_score(text) for text in texts])
