"""Check connected components against a pure-Python reference, and conflicting review handling."""

import pytest
from lexigraph.operators.links.components import find_connected_components
from lexigraph.operators.links.reviews import (
    get_latest_verdicts,
    get_reported_pages,
    get_trusted_pages,
)
from tests import brute_force
from tests.frames import adjacency, collect_by_key, create_df, collect_rows

SOURCE_PAGES = [
    "s1/8",
    "s2/9",
    "s3/10",
    "17",
    "017",
    "chain-0",
    "book-0",
    "ring-7",
    "not in the graph",
]


def build_long_path_graph():
    """Build chains, a cycle and a bidirectional path, each far longer than one search phase."""
    return [
        *(f"chain-{i}\tchain-{i + 1}\tchain-{i + 1}" for i in range(400)),
        *(f"ring-{i}\tring-{(i + 1) % 150}" for i in range(150)),
        *(f"ramp-{i}\tramp-{i + 1}\tleaf-{i}" for i in range(90)),
        *(
            f"book-{i}\tbook-{max(i - 1, 0)}\tbook-{min(i + 1, 119)}"
            for i in range(120)
        ),
        *("ramp-90\tring-3", "fork\tchain-5\tchain-300", "mixed\tchain-0\tramp-0"),
    ]


@pytest.fixture(params=["sparse", "awkward", "long paths", "empty"])
def lines(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        return brute_force.read_table_lines(
            request.getfixturevalue("awkward_tables"), "adjacency_lines"
        )
    # The upstream cycle is strongly connected but not a spider trap: it links to the downstream one.
    cycles = [
        "up-a\tup-b",
        "up-b\tup-a\tdown-a",
        "down-a\tdown-b",
        "down-b\tdown-a\tdown-b",
    ]
    sparse = (
        brute_force.generate_adjacency_lines(seed=5, n_pages=300, most_links=2) + cycles
    )
    return {"sparse": sparse, "long paths": build_long_path_graph(), "empty": []}[
        request.param
    ]


def test_connected_components(spark, lines):
    expected = brute_force.find_components(brute_force.build_adjacency_lists(lines))
    assert (
        collect_by_key(find_connected_components(adjacency(spark, lines))) == expected
    )


def test_conflicting_reviews(spark):
    verdicts = [
        ("a", False),
        ("a", None),
        ("b", True),
        ("b", False),
        ("c", None),
        (None, False),
    ]
    rows = [(i, *verdict) for i, verdict in enumerate(verdicts)]
    reviews = create_df(spark, rows, "review_id long, page string, spam boolean")
    assert collect_rows(get_trusted_pages(reviews)) == [("a",)]
    assert collect_rows(get_reported_pages(reviews)) == [("b",)]
    assert collect_by_key(get_latest_verdicts(reviews)) == {
        "a": (0, False),
        "b": (3, False),
    }
