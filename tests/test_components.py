"""Tests for connected components against a pure-Python reference implementation."""

import random
from collections import defaultdict

from launchlens.analytics.queries import creative_families
from launchlens.operators.components import connected_components
from tests.builders import MONDAY, make_daily_row
from tests.comparing import collect_sorted_rows


def _reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(600)]
    edges += [(str(rng.randrange(800)), str(rng.randrange(800))) for _ in range(500)]
    edges += [("loop", "loop"), *edges[:5]]
    nodes_by_component = defaultdict(set)
    labels = connected_components(
        spark.createDataFrame(edges, "a STRING, b STRING")
    ).collect()
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == _reference_connected_components(edges)
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_creative_families_link_renamed_ads_and_ignore_placeholder_names(spark, inputs):
    names_by_ad = {
        "9": ["Hook", "Cut"],
        "10": [" CUT ", "End"],
        "8": ["end"],
        "7": ["Untitled Ad", None],
    }
    names_by_ad["6"] = ["untitled ad", "end\t"]
    daily_rows = [
        make_daily_row(ad_id, n, 1, ad_name=name)
        for ad_id in names_by_ad
        for n, name in enumerate(names_by_ad[ad_id])
    ]
    assert collect_sorted_rows(
        creative_families(spark, inputs.land("ad_daily", daily_rows).dir)
    ) == [
        ("10", "10", 3, 5, MONDAY),
        ("6", "6", 1, 2, MONDAY),
        ("7", "7", 1, 2, MONDAY),
        ("8", "10", 3, 5, MONDAY),
        ("9", "10", 3, 5, MONDAY),
    ]
