"""Brute-force reference implementations of rules that SQL cannot express, using all-pairs comparison and exact fractions."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

from siteledger.functions.text import WHITE_SPACE


def normalize_address(address: str | None) -> str:
    text = re.sub(f"[{WHITE_SPACE}]+", " ", (address or "").lower())
    text = re.sub(r"nummer|nr\.?", "nr", re.sub(r"straat|str\.?", "straat", text))
    return "".join(
        char for char in text if char in "_ " or unicodedata.category(char)[0] in "LN"
    ).strip(" ")


@cache
def scored_text(standard: str) -> str:
    return re.sub("[\x80-\xff]", "", standard).strip(" ")


def lcs_length(a: str, b: str) -> int:
    """Compute the LCS length with Hunt-Szymanski: `ends[k]` is the earliest end in `b` of a common subsequence of length k."""
    ends = [0]
    for char in a:
        for length in reversed(range(len(ends))):
            if end := b.find(char, ends[length]) + 1:
                ends[length + 1 : length + 2] = [
                    min([end, *ends[length + 1 : length + 2]])
                ]
    return len(ends) - 1


def ratio(a: str, b: str) -> int:
    return round(Fraction(200 * lcs_length(a, b), len(a) + len(b))) if a and b else 0


def sliding_ratio(a: str, b: str) -> int:
    shorter, longer = sorted((a, b), key=len)
    windows = {
        longer[start : start + len(shorter)]
        for start in range(len(longer) - len(shorter) + 1)
    }
    return (
        100
        if shorter and shorter in windows
        else max(_cached_ratio(shorter, window) for window in windows)
    )


_cached_ratio = cache(ratio)


@cache
def similarity(a: str, b: str) -> int:
    """Return the similarity score of two normalized addresses."""
    a, b = scored_text(a), scored_text(b)
    if not a or not b:
        return 0
    tokens_a, tokens_b = a.split(), b.split()
    common_tokens = sorted(set(tokens_a) & set(tokens_b))
    token_set_strings = [
        " ".join(common_tokens + sorted(set(tokens) - set(common_tokens)))
        for tokens in ([], tokens_a, tokens_b)
    ]
    comparison_pairs = [
        (" ".join(sorted(tokens_a)), " ".join(sorted(tokens_b))),
        *combinations(token_set_strings, 2),
    ]

    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    scorer = ratio if length_ratio < Fraction(3, 2) else sliding_ratio
    weight = (
        1
        if scorer is ratio
        else Fraction(9, 10) if length_ratio <= 8 else Fraction(6, 10)
    )
    token_score = max(scorer(*pair) for pair in comparison_pairs)
    return round(
        max(
            ratio(a, b), weight * scorer(a, b), weight * Fraction(95, 100) * token_score
        )
    )


def build_geocode_lookup(geocodes: Iterable[dict]) -> dict[str, dict[str, dict]]:
    """Index geocodes by sector and normalized address, keeping the first row number and the last coordinates."""
    lookup = defaultdict(dict)
    for row in sorted(geocodes, key=lambda row: row["source_row"]):
        if address := normalize_address(row["full_address"]):
            entry = lookup[row["sector"]].setdefault(
                address, {"lookup_row": row["source_row"]}
            )
            entry.update(latitude=row["latitude"], longitude=row["longitude"])
    return lookup


def rank_candidates(
    location: dict, lookup: dict[str, dict[str, dict]]
) -> list[tuple[int, str, dict]]:
    """Return (score, address, entry) for each candidate in the location's postcode, highest score first."""
    query = normalize_address(location["full_address"])
    sector_entries = lookup[location["education_sector"]]
    if not query or query in sector_entries:
        return []
    postcode = location["postcode_cleaned"]
    candidates = (
        text for text in sector_entries if postcode in text and postcode in text.split()
    )
    scored = [
        (similarity(query, text), text, sector_entries[text]) for text in candidates
    ]
    return sorted(
        scored, key=lambda candidate: (-candidate[0], candidate[2]["lookup_row"])
    )


def match(
    location: dict, lookup: dict[str, dict[str, dict]], threshold: int = 85
) -> tuple:
    """Return the best match as (method, score, tie count, lookup row, latitude, longitude)."""
    if exact := lookup[location["education_sector"]].get(
        normalize_address(location["full_address"])
    ):
        return "exact", 100, 1, *exact.values()
    ranked = rank_candidates(location, lookup)
    if not ranked or ranked[0][0] < threshold:
        return "none", None, 0, None, None, None
    score, _, entry = ranked[0]
    return (
        "fuzzy",
        score,
        sum(other_score == score for other_score, _, _ in ranked),
        *entry.values(),
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


@cache
def grams(text: str) -> frozenset[str]:
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def ngram_similarity(a: str, b: str) -> float:
    return len(grams(a) & grams(b)) / (len(grams(a) | grams(b)) or 1)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(end - start) / 2) ** 2 for start, end in zip(a, b)
    )
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return 2 * 6_371_000 * math.asin(math.sqrt(hav_lat + cos_lat_product * hav_lon))
