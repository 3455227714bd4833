"""Tests for household resolution and renewal chains on difficult graph topologies: long paths, stars and cycles."""

import random
from collections import defaultdict

from tests.builders import april, make_dataframe, table
from tests.comparison import assert_rows_equal
from viewmart import DEFAULT_RULES
from viewmart.operators.graphs import (
    connected_components,
    resolve_households,
    renewal_chains,
)


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    path_edges = [(n, n + 1) for n in range(1_000)]
    star_edges = [(-1, -n) for n in range(2, 500)]
    edges = [
        *path_edges,
        *star_edges,
        *[tuple(rng.sample(range(2_000, 3_000), 2)) for _ in range(500)],
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)
    actual = defaultdict(set)
    for node, component in connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_households_only_link_contracts_with_at_most_ten_devices(spark):
    devices = {
        "ten": [*range(10), None],
        "eleven": range(9, 20),
        "😀": [9],
        "ｚ": [0, None],
        "": [19],
        None: [9, 19],
    }
    log_rows = [
        (1, contract, None, None, april(1), device, None)
        for contract in devices
        for device in devices[contract]
    ]
    expected = [
        ("ten", "ten", 3),
        ("😀", "ten", 3),
        ("ｚ", "ten", 3),
        ("eleven", "eleven", 1),
        ("", "", 1),
    ]
    assert_rows_equal(
        resolve_households(table(spark, "viewing_log", log_rows)), expected
    )


def test_long_chains_resolve_to_root_and_chains_reaching_a_cycle_are_flagged(spark):
    chain = [(f"C{n}", None, None, april(n), None, f"C{n - 1}") for n in range(300)]
    cyclic_chain = [
        (f"L{n}", None, None, None, None, f"L{n - 1 if n else 4}") for n in range(20)
    ]
    usage_rows = [(row[0], 1, 0, 0, 0, 2) for row in chain]
    warehouse_df = make_dataframe(
        spark, usage_rows, f"Contract string, {DEFAULT_RULES.measure_schema}"
    )
    expected = [(f"C{n}", "C0", n, april(0), 3 * (n + 1), False) for n in range(300)]
    expected += [(row[0], None, None, None, None, True) for row in cyclic_chain]
    assert_rows_equal(
        renewal_chains(table(spark, "subscribers", chain + cyclic_chain), warehouse_df),
        expected,
    )
