"""Tests for the generic operators, using skewed keys and forced shuffles."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from siteledger.operators import skew
from siteledger.operators.components import with_connected_component
from siteledger.operators.edit_join import find_edit_distance_pairs
from siteledger.operators.ordering import with_running_total, weighted_median
from siteledger.operators.picks import first_per_key
from tests import brute_force
from tests.support import assert_same_rows, make_df, misspell, get_physical_plan, tuples


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def skewed(spark, dice):
    """Return a DataFrame in which about a third of the rows share one hot key and some have a null key."""
    keys = [
        dice.choice([0, 0, None, *dice.sample(range(1, 50), 3)]) for _ in range(600)
    ]
    return make_df(spark, row=range(600), key=keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_on_a_cluster, how):
    lookup_df = make_df(spark, key=[0, 0, 1, 2, None, 99], value=list("abcdef"))
    salted_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert "_left_slice" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, ["key"], how).toArrow())


def test_fits_broadcast_respects_size_limit(spark, skewed):
    assert skew.fits_broadcast(skewed)
    assert not skew.fits_broadcast(spark.range(10**9))


def test_tiled_join_bounds_tile_size_and_matches_inner_join(
    spark, skewed, as_on_a_cluster
):
    other_df = skewed.withColumnRenamed("row", "other")
    left_df, right_df, tile_keys = skew.split_into_tiles(skewed, other_df, ["key"], 20)
    for df in (left_df, right_df):
        assert max(Counter(tuples(df, *tile_keys)).values()) < 40
    assert_same_rows(
        skew.tiled_join(skewed, other_df, ["key"]),
        skewed.join(other_df, "key").toArrow(),
    )


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_per_key(skewed, ["key"], ["row"])
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_carry_across_partitions(skewed, as_on_a_cluster, keys):
    groups = defaultdict(list)
    for row, key in tuples(skewed.dropna()):
        groups[key if keys else None].append((row, key))
    expected = [
        (*row, total)
        for rows in groups.values()
        for row, total in zip(rows, accumulate(value for value, _ in rows))
    ]
    assert_same_rows(
        with_running_total(skewed.dropna(), keys, ["row"], "row", "total"), expected
    )


def test_weighted_medians_are_exact(spark, dice, as_on_a_cluster):
    rows = [
        (
            dice.choice([0, dice.randrange(40)]),
            float(dice.randrange(30)),
            dice.randint(1, 3),
        )
        for _ in range(200)
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight
    df = make_df(spark, **dict(zip(("key", "value", "weight"), zip(*rows))))
    expected = [
        (key, statistics.median(values), len(values))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(weighted_median(df, ["key"], "value", "weight"), expected)


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(
    spark, dice, as_on_a_cluster
):
    shuffled_nodes = dice.sample(range(1000, 1500), 500)
    edges = [
        *zip(range(500), range(1, 501)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2600)),
        *((dice.randrange(3000, 3400), dice.randrange(3000, 3400)) for _ in range(200)),
        (3500, 3500),
    ]
    a, b = zip(*edges)
    nodes_by_component = defaultdict(set)
    for node, component in tuples(
        with_connected_component(
            make_df(spark, node=range(3600)), "node", make_df(spark, a=a, b=b)
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.find_connected_components(range(3600), edges))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_edit_distance_pairs_in_small_and_large_blocks(spark, dice, as_on_a_cluster):
    # Deliberately misspelt synthetic street names, with lengths around each threshold where the algorithm changes.
    streets = [
        "".join(dice.choices("abcdeĳ𐐨", k=length))
        for length in (0, 1, 3, 12, 39, 40, 41, 43, 70)
    ]
    texts = [
        misspell(street, dice, dice.randrange(4))
        for street in streets
        for _ in range(14)
    ]
    blocks = [
        0 if dice.random() < 0.8 else node // 40 + 1 for node in range(len(texts))
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if blocks[a] == blocks[b] and abs(len(texts[a]) - len(texts[b])) <= 2
        if brute_force.edit_distance(texts[a], texts[b]) <= 2
    ]
    df = make_df(spark, node=range(len(texts)), block=blocks, text=texts)
    assert_same_rows(find_edit_distance_pairs(df, ["block"], "text", "node"), expected)
