"""Tests for quartile digests, using a pure-Python count of every byte triplet as the reference."""

import math
import random
import zlib
from itertools import combinations, product
from statistics import mean

from siteledger.llm import fingerprints
from siteledger.llm.fingerprints import (
    MAX_DISTANCE,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from siteledger.llm.words import generate_hash_multipliers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, read_input_rows, get_test_data_dir, tuples


def plain_digest(text: str | None) -> str:
    content, counts = (text or "").encode(), [0] * 128
    salts = list(
        zip(
            combinations(range(4), 2),
            generate_hash_multipliers(6, "byte triplets").tolist(),
        )
    )
    padded = bytes(4) + content
    for start, (offsets, salt) in product(range(len(content)), salts):
        triplet = sum(padded[start + offset] << 8 * offset for offset in (*offsets, 4))
        counts[triplet * salt % 2**64 >> 57] += 1
    q1, q2, q3 = quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    header = (
        f"{zlib.crc32(content) % 256:02x}{int(4 * math.log2(len(content) + 1)):02x}"
    )
    return (
        f"{header}{15 * q1 // (q3 or 1):x}{15 * q2 // (q3 or 1):x}{int(body, 4):064x}"
    )


def reference_distance(a: str, b: str) -> int:
    def parse_digest(digest: str) -> list[int]:
        header = [
            int(field, 16) for field in (digest[:2], digest[2:4], digest[4], digest[5])
        ]
        return header + [int(digest[6:], 16) >> 2 * bucket & 3 for bucket in range(128)]

    checksum_diff, length_diff, q1_ratio_diff, q2_ratio_diff, *bucket_diffs = (
        abs(x - y) for x, y in zip(parse_digest(a), parse_digest(b))
    )
    header_cost = min(checksum_diff, 1) + min(
        length_diff * fingerprints.LENGTH_STEP_COST, fingerprints.MAX_LENGTH_COST
    )
    ratio_cost = (q1_ratio_diff + q2_ratio_diff) * fingerprints.RATIO_STEP_COST
    return min(
        header_cost
        + ratio_cost
        + sum(6 if diff == 3 else diff for diff in bucket_diffs),
        MAX_DISTANCE,
    )


def compute_similarities(spark, pairs: list[tuple[str, str]]) -> list[float]:
    a, b = zip(*pairs)
    pairs_df = make_df(spark, number=range(len(a)), a=a, b=b)
    return [
        score
        for _, score in tuples(
            pairs_df.select(
                "number", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
            )
        )
    ]


def test_digests_match_reference_for_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        generate_text(random.Random(1), 6_000),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "fingerprint"
    )
    assert tuples(documents_df.select("doc_id", fingerprint("text"))) == list(
        enumerate(map(plain_digest, texts))
    )


def test_distances_match_reference_and_are_bounded(spark):
    rng = random.Random(2)
    digests = [
        *map(
            plain_digest,
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 20 * size) for size in range(1, 9)),
            ],
        ),
        "0" * 70,
        "f" * 70,
    ]
    a, b = zip(*product(digests, repeat=2))
    actual = tuples(make_df(spark, a=a, b=b).select("a", "b", difference("a", "b")))
    assert all(
        distance == reference_distance(x, y) and (distance == 0) == (x == y)
        for x, y, distance in actual
    )
    assert max(distance for *_, distance in actual) == MAX_DISTANCE


def test_similarity_decreases_as_more_text_changes(spark):
    rng = random.Random(3)
    texts = [
        row["text"]
        for row in read_input_rows(get_test_data_dir("sf0.001"), "documents")
        if len(row["text"].split()) > 100
    ]
    rotated_texts = texts[1:] + texts[:1]
    minor_edit_scores = compute_similarities(
        spark,
        [
            (" ".join(text.split()), replace_random_words(text, rng, 2))
            for text in texts
        ],
    )
    half_replaced_scores = compute_similarities(
        spark,
        [
            (a, a[: len(a) // 2] + b[: len(a) // 2])
            for a, b in zip(texts, rotated_texts)
        ],
    )
    unrelated_scores = compute_similarities(spark, list(zip(texts, rotated_texts)))
    assert (
        1
        > mean(minor_edit_scores)
        > 0.9
        > mean(half_replaced_scores)
        > mean(unrelated_scores) + 0.15
    )
    assert (
        mean(
            half_replaced > unrelated
            for half_replaced, unrelated in zip(half_replaced_scores, unrelated_scores)
        )
        > 0.95
    )


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(random.Random(4), 100_000)
    identical_score, extended_score = compute_similarities(
        spark,
        [
            (prefix, prefix),
            (prefix + "0123456789" * 9_999, prefix + "!#$%&()*+-" * 9_999),
        ],
    )
    assert identical_score == 1 > extended_score


def test_null_digest_returns_null_and_empty_input_returns_no_rows(spark):
    digests_df = make_df(spark, a=["0" * 70, None], b=[None, "0" * 70])
    assert tuples(digests_df.select(difference("a", "b"))) == [(None,)] * 2
    assert tuples(make_documents_df(spark, []).select(fingerprint("text"))) == []
