"""Brute-force reference implementations of the corpus operators, using all-pairs comparison instead of hashing."""

import hashlib
import math
import re
import struct
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations
from operator import mul

from tokenizers import Tokenizer

from siteledger.llm.tokens import vocabulary_path
from tests.brute_force import find_connected_components


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))


def encode_full_text(text: str | None, vocabulary: str) -> list[int]:
    return [*_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]


def packed_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def word_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


@cache
def _shingles(text: str | None, length: int) -> frozenset[tuple[str, ...]]:
    words = split_words(text)
    return frozenset(word_ngrams(words, min(length, len(words))) if words else ())


def jaccard(a: str | None, b: str | None, length: int = 5) -> float:
    shingles_a = _shingles(a, length)
    shingles_b = _shingles(b, length)
    intersection_size = len(shingles_a & shingles_b)
    return intersection_size and intersection_size / (
        len(shingles_a) + len(shingles_b) - intersection_size
    )


def cluster_linked_items(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[tuple[int, int, int]]:
    """Return (index, lowest index in its connected component, degree) for each item."""
    indices = range(len(items))
    edges = [
        (a, b) for a, b in combinations(indices, 2) if is_linked(items[a], items[b])
    ]
    degrees = Counter(index for edge in edges for index in edge)
    return sorted(
        (index, min(component), degrees[index])
        for component in find_connected_components(indices, edges)
        for index in component
    )


def find_duplicate_positions(
    rows: Sequence[tuple[int | None, str | None]], length: int = 13
) -> list[set[int]]:
    """Return, per document, the word positions covered by an n-gram that also occurs in a document with a lower ID."""
    ranked = [
        (
            float("inf") if doc_id is None else doc_id,
            word_ngrams(split_words(text), length),
        )
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {
        ngram: rank for rank, ngrams in sorted(ranked, reverse=True) for ngram in ngrams
    }
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_rank_by_ngram[ngram] < rank
            for offset in range(length)
        }
        for rank, ngrams in ranked
    ]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    """Return the number of sequences needed by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def hard_negatives(rows: list[tuple], anchor_every: int) -> list[tuple]:
    """Mine hard-negative triplets from (ID, vector, label) rows, scoring every row with arbitrary-precision integers."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and sum((256 * x) ** 2 for x in vector) < 2**62
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_every == 0
    ):
        candidates = (
            row
            for row in valid_rows
            if row[0] != anchor_id and len(row[1]) == len(anchor_vector)
        )
        ranked = sorted(
            (-sum(map(mul, anchor_vector, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in candidates
        )
        positives, negatives = (
            [
                (vec_id, -negated_score)
                for negated_score, vec_id, same_label in ranked
                if same_label == is_positive
            ]
            for is_positive in (True, False)
        )
        for positive_id, positive_score in positives[:5]:
            hard_candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if 80 * positive_score <= 100 * score <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(hard_candidates[:5], 1)
            ]
    return triplets


def extract_alpha_tokens(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def group_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Return (word, canonical form, root, count, neighbour count, form count) per word by enumerating single-character edits."""
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    for word in counts:
        edits = {
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in ("", *alphabet)
        }
        for other in (edits & counts.keys()) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            w,
            canonical_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(canonical_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def compute_chat_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digests for the default chat template directly from (conversation, turn, role, text) rows."""
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, indexed_turns in conversations.items():
        turns = [(role, text) for *_, role, text in sorted(indexed_turns)]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        escape_count = len(re.findall(r"\\|### |</turn>", serialized_turns)) + sum(
            role.count(": ") for role, _ in turns
        )
        length = (
            sum(len(f"### {role}: {text}</turn>\n") for role, text in turns)
            + escape_count
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_turns, loss_text)
        )
        digests.append(
            (conv_id, len(turns), turns_digest, len(loss_text), loss_digest, length)
        )
    return digests
