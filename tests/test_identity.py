"""Tests for fuzzy matching and identity resolution against brute-force results. All names are synthetic."""

import random
from itertools import combinations, product
from string import ascii_uppercase

import pytest

from giftledger.operators import components, fuzzy, identity
from giftledger.sources.catalog import CONTRIBUTORS
from tests.support import (
    to_multiset,
    collect_by_key,
    make_donor,
    frame,
    make_gift,
    make_star,
)


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            substitution_cost = previous[column] + (a != b)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def add_typos(rng, name):
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", "A", "B"])
            + name[position + rng.randrange(2) :]
        )
    return name or "A"


def groups(labels):
    nodes_by_label = {}
    for node, label in labels.items():
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize("block_limit", [10, 10_000])
def test_fuzzy_pairs_match_brute_force(spark, block_limit):
    rng = random.Random(3)
    donors = []
    for length in (1, 2, 3, 5, 8, 13):
        last, first = ("".join(rng.choices("ABC", k=length)) for _ in range(2))
        donors += [
            (add_typos(rng, last), add_typos(rng, first), rng.choice("XXXY"))
            for _ in range(50)
        ]
    keyed_donors = [(f"{i:03}", *donor) for i, donor in enumerate(donors)]
    expected = {
        (a[0], b[0], a[3], distance): 1
        for a, b in combinations(keyed_donors, 2)
        if a[3] == b[3]
        and (distance := edit_distance(f"{a[1]} {a[2]}", f"{b[1]} {b[2]}")) <= 2
    }
    rows = [
        make_donor(key, last_name=last, first_name=first, postal_code=postal_code)
        for key, last, first, postal_code in keyed_donors
    ]
    pairs_df = fuzzy.find_fuzzy_donor_pairs(
        frame(spark, CONTRIBUTORS.schema, rows), block_limit
    )
    assert to_multiset(pairs_df) == expected


def test_fuzzy_pairs_compare_full_names_and_skip_incomplete_donors(spark):
    long_name = "Abcdefg" * 500
    rows = [
        make_donor("a", last_name=long_name, first_name="Zoé", postal_code="k0k 0k0"),
        make_donor(
            "b", last_name=f"X{long_name}", first_name="Zoey", postal_code="K0K0K0"
        ),
        make_donor("c", last_name=long_name, first_name="Mark", postal_code="K0K0K0"),
        *(
            make_donor(key, last_name="Doe", first_name="王", postal_code="K0K0K0")
            for key in "de"
        ),
        *(
            make_donor(key, last_name="Doe", first_name="Sam", postal_code=" ")
            for key in "fg"
        ),
    ]
    pairs_df = fuzzy.find_fuzzy_donor_pairs(frame(spark, CONTRIBUTORS.schema, rows))
    assert pairs_df.collect() == [("a", "b", "K0K0K0", 2)]


def test_block_splitting_preserves_all_pairs_of_short_names(spark):
    name_parts = [
        "".join(letters) for size in (1, 2, 3) for letters in product("AB", repeat=size)
    ]
    names = sorted(f"{last} {first}" for last, first in product(name_parts, repeat=2))
    rows = [
        make_donor(f"{last} {first}", last_name=last, first_name=first, postal_code="X")
        for last, first in map(str.split, names)
    ]
    pairs_df = fuzzy.find_fuzzy_donor_pairs(
        frame(spark, CONTRIBUTORS.schema, rows), block_limit=2
    )
    distances = {(a, b): edit_distance(a, b) for a, b in combinations(names, 2)}
    assert to_multiset(pairs_df) == {
        (*pair, "X", edits): 1 for pair, edits in distances.items() if edits <= 2
    }


def test_skewed_last_name_is_split_into_small_blocks(spark, monkeypatch):
    rng = random.Random(4)
    first_names = ["".join(rng.choices(ascii_uppercase, k=9)) for _ in range(2000)] + [
        "Sam",
        "Pam",
    ]
    rows = [
        make_donor(
            f"{i:04}",
            last_name="Featherstonehaugh" * 2,
            first_name=name,
            postal_code="X",
        )
        for i, name in enumerate(first_names)
    ]
    rows.append(make_donor("short", last_name="Li", first_name="J.", postal_code="X"))
    max_block_sizes = []
    original_compare = fuzzy._compare

    def compare_spy(blocks_df):
        max_block_sizes.append(
            blocks_df.groupBy("block").count().selectExpr("max(count)").first()[0] or 0
        )
        return original_compare(blocks_df)

    monkeypatch.setattr(fuzzy, "_compare", compare_spy)
    pairs_df = fuzzy.find_fuzzy_donor_pairs(frame(spark, CONTRIBUTORS.schema, rows))
    assert pairs_df.collect() == [("2000", "2001", "X", 1)]
    assert max(max_block_sizes) <= fuzzy.MAX_BLOCK_SIZE


def test_identical_names_are_paired_once_across_multiple_partitions(spark):
    keys = [f"{i:03}" for i in range(200)]
    rows = [
        make_donor(key, last_name="Doe", first_name="Sam", postal_code="X")
        for key in keys
    ]
    pairs_df = fuzzy.find_fuzzy_donor_pairs(frame(spark, CONTRIBUTORS.schema, rows))
    assert to_multiset(pairs_df) == {
        (left, right, "X", 0): 1 for left, right in combinations(keys, 2)
    }
    num_partitions = len(to_multiset(pairs_df.selectExpr("spark_partition_id()")))
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_connected_components_of_long_chain_star_and_cycle(spark, folder):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, leaf) for leaf in range(400, 500))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    labels_df = components.connected_components(
        frame(spark, "a int, b int", edges), folder
    )
    assert groups(collect_by_key(labels_df, "node", "label")) == {
        frozenset(range(300)),
        frozenset(range(400, 500)),
        frozenset(range(500, 503)),
    }


def test_transitive_match_through_donor_without_gifts_detects_hidden_breach(spark):
    donors = [
        make_donor("a", last_name="Côté", first_name="S.", postal_code="k0k 0k0"),
        make_donor(
            "b", last_name="Cote", first_name="Sam", postal_code="K0K0K0", city="X"
        ),
        make_donor(
            "c", last_name="COTE", first_name="Sám", postal_code="H1A1A1", city="X"
        ),
        make_donor("d", last_name="Cote", first_name="Sam", city="x"),
    ]
    gifts = [
        make_gift("a", 2000),
        make_gift("c", 2000),
        make_gift("d", 2000),
        make_gift("unknown", 4000),
    ]
    breaches_df = identity.find_identity_cap_breaches(make_star(spark, gifts, donors))
    assert collect_by_key(
        breaches_df, "identity_key", "key_count", "refund_amount", "is_hidden"
    ) == {
        "a": (2, 575, True),
        "unknown": (1, 575, False),
    }
