"""Compare heavy sections against a reference that removes each section's pages bottom-up."""

import random
from fractions import Fraction

from lexigraph.operators.links import sections
from tests.calls import spy_on
from tests.frames import collect_by_key, create_df

RANK_SCHEMA = "page string, rank double"


def test_heavy_sections_match_bottom_up_reference(spark, as_if_large):
    rng = random.Random(0)
    paths = (
        rng.choices(["a", "a", "a", "b", ""], k=rng.randint(1, 7)) for _ in range(400)
    )
    ranks = {tuple(path): rng.randint(1, 20) for path in paths}
    prefixes = {path[:depth] for path in ranks for depth in range(1, len(path) + 1)}
    remaining, expected = dict(ranks), {}
    for prefix in sorted(prefixes, key=len, reverse=True):
        subtree = [path for path in ranks if path[: len(prefix)] == prefix]
        if sum(remaining.get(path, 0) for path in subtree) >= Fraction(
            sum(ranks.values()), 25
        ):
            totals = sum(map(ranks.get, subtree)), sum(
                remaining.pop(path, 0) for path in subtree
            )
            expected["/".join(prefix)] = (len(prefix), len(subtree), *totals)
    rows = [("/".join(path), rank) for path, rank in ranks.items()]
    rows += [(None, 500.0), ("unranked", None), ("negative", -500.0)]
    assert (
        collect_by_key(
            sections.find_heavy_sections(create_df(spark, rows, RANK_SCHEMA), 0.04)
        )
        == expected
    )


def test_materialization_count_does_not_grow_with_path_depth(spark, monkeypatch):
    materialized = spy_on(monkeypatch, sections, "fresh_table")
    deep_path = "site" + "/d" * 300
    rows = [(f"{deep_path}/{n}", 0.1) for n in range(3)] + [
        (f"site/{n}", 0.1) for n in range(7)
    ]
    result = sections.find_heavy_sections(create_df(spark, rows, RANK_SCHEMA), 0.3)
    assert (
        collect_by_key(result.select("section", "n_pages"))
        == {deep_path: 3, "site": 10}
        and len(materialized) == 2
    )


def test_empty_input_returns_no_sections(spark):
    assert sections.find_heavy_sections(create_df(spark, [], RANK_SCHEMA)).isEmpty()
