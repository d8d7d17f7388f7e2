"""Tests for the address similarity score and its bounds against an exact brute-force reference."""

import random

import pytest
from siteledger.plans.matching.evaluation import (
    address_similarity,
    match_threshold_curve,
)
from tests import brute_force
from tests.support import assert_same_rows, misspell, read_input_rows, get_test_data_dir


@pytest.fixture(scope="module")
def pairs() -> list[tuple[str, str]]:
    """Pair synthetic strings with corrupted copies, covering each length and length ratio the score distinguishes."""
    rng = random.Random(3)

    def generate_words(count: int) -> list[str]:
        return [
            "".join(rng.choices("abcdefghĳ𐐨", k=rng.choice([1, 2, 4, 9, 17, 33])))
            for _ in range(count)
        ]

    def generate_pair() -> tuple[str, str]:
        original_words = generate_words(rng.randint(1, 3)) * rng.choice([1, 1, 1, 2])
        corrupted_words = [
            misspell(word, rng, rng.choice([0, 1, 1, 2])) for word in original_words
        ]
        if rng.random() < 0.3:
            corrupted_words.sort()
        separator = rng.choice([" ", "  ", ""])
        padded = separator.join(
            [
                *generate_words(rng.choice([0, 1])),
                " ".join(corrupted_words),
                *generate_words(rng.choice([0, 1, 2])),
            ]
        )
        pair = [
            " ".join(original_words),
            " ".join([padded.strip()] * rng.choice([1] * 9 + [3])).strip(),
        ]
        rng.shuffle(pair)
        return tuple(pair)

    return [
        *(generate_pair() for _ in range(700)),
        ("", ""),
        ("a", ""),
        ("xabcy", "abc abc abc"),
        ("ab", "c" * 14 + "ab"),
    ]


def score_address_pairs(folder: str) -> list[tuple[dict, int]]:
    def score(pair: dict) -> int:
        return brute_force.similarity(
            *(
                brute_force.normalize_address(pair[column])
                for column in ("address_a", "address_b")
            )
        )

    return [(pair, score(pair)) for pair in read_input_rows(folder, "address_pairs")]


def test_address_pairs_are_scored_after_normalization(spark, awkward):
    for folder in (awkward, get_test_data_dir("sf0.01")):
        expected = [
            (pair["pair_id"], score) for pair, score in score_address_pairs(folder)
        ]
        assert_same_rows(address_similarity(spark, folder), expected)


def test_threshold_curve(spark, awkward):
    scored_pairs = score_address_pairs(awkward)
    positive_scores, negative_scores = (
        [score for pair, score in scored_pairs if pair["same_place"] is label]
        for label in (True, False)
    )
    expected = []
    for threshold in range(101):
        true_positives, false_positives = (
            sum(score >= threshold for score in scores)
            for scores in (positive_scores, negative_scores)
        )
        precision = (
            true_positives / (true_positives + false_positives)
            if true_positives + false_positives
            else None
        )
        expected.append(
            (
                threshold,
                true_positives,
                false_positives,
                len(positive_scores) - true_positives,
                precision,
                true_positives / len(positive_scores),
            )
        )
    assert_same_rows(match_threshold_curve(spark, awkward), expected)
