"""Test queries on a small synthetic dataset against hand-computed results."""

import math

import pytest

from lexigraph.queries import links, pages, ranks, words
from tests import brute_force
from tests.duck import assert_same_rows
from tests.frames import collect_rows
from tests.small_tables import march_utc, write_tables

ADJACENCY = ["a/1\tb/1", "a/1\tb/1\tb/1\tb/2\ta/2", "b/1\tb/1", "a/2", "", None]
STATE = [
    "a/1\t0.5\tb/1\tc",
    "a/1\t2\tb/1\tb/1",
    "b/1\t0.25\tb/1",
    "b/2\t0.25",
    "a/2\tNaN",
]
SIGHTINGS = [(1, "x", "y"), (1, "x", "y"), (2, "x", "y"), (3, "x", "z"), (4, "x ", "y")]
TABLES = {
    "adjacency_lines": list(enumerate(ADJACENCY)),
    "rank_state_lines": list(enumerate(STATE)),
    "link_pairs": [(pair_id, None, src, dst) for pair_id, src, dst in SIGHTINGS],
    "page_reviews": [
        (1, "a/1", None, False),
        (2, "b/1", None, False),
        (3, "b/1", None, True),
    ],
    "recrawl_lines": [
        (1, march_utc(1), True, "b/2"),
        (2, march_utc(1), None, "p\tq\tq\tr"),
        (3, march_utc(2), False, "p\tr"),
        (4, march_utc(2), False, "p\tq"),
        (5, march_utc(3), True, "p\tq"),
        (6, march_utc(4), False, "p\tq"),
        (7, None, False, "p\ts"),
    ],
    "corpus_left": [
        (1, "a/1", march_utc(1), "x y the z x"),
        (2, "b/1", march_utc(2), "x y"),
        (3, None, None, "w z"),
    ],
    "corpus_right": [
        (1, "a/1", march_utc(2), "x y z the"),
        (2, "b/2", march_utc(3), "w x"),
        (3, "a/2", march_utc(3), "x"),
    ],
    "stopword_lines": list(enumerate(["the", "the", "x y", None])),
    "search_lines": [(1, "y the x"), (2, "x"), (3, "the")],
}


def compute_self_loop_rank(first_rank, inflow, damping=0.85, iteration=10):
    """Return the rank of a page that links only to itself, given constant inflow after iteration 1."""
    limit = inflow / (1 - damping)
    return limit + (first_rank - limit) * damping ** (iteration - 1)


def expected_ranks_after(iteration=10, damping=0.85, first_credit=2.5):
    """Return the expected rank of each page after the given iteration.

    a/1 has no inlinks. It contributes a quarter of its rank each to a/2 and b/2, and half to
    b/1, which has a self-loop.
    """
    base = (1 - damping) / 4
    leaf = base + damping * (base if iteration > 1 else 1) / 4
    loop = compute_self_loop_rank(
        base + damping * first_credit, base + damping * base / 2, damping, iteration
    )
    return {"a/1": base, "a/2": leaf, "b/1": loop, "b/2": leaf}


def expected_trace():
    for iteration in range(1, 11):
        current, previous = expected_ranks_after(iteration), expected_ranks_after(
            max(iteration - 1, 1)
        )
        l1_delta = (
            sum(abs(current[page] - previous[page]) for page in current)
            if iteration > 1
            else None
        )
        yield iteration, sum(current.values()), current["b/1"], 2 * current[
            "a/2"
        ], l1_delta


def expected_normalized_ranks():
    source = leaf = 0.25
    for _ in range(10):
        teleport = (0.15 + 0.85 * 2 * leaf) / 4
        source, leaf = teleport, teleport + 0.85 * source / 4
    return [
        ("a/1", source),
        ("a/2", leaf),
        ("b/2", leaf),
        ("b/1", 1 - source - 2 * leaf),
    ]


def expected_hits_scores():
    source_hub = loop_hub = 1
    for _ in range(10):
        leaf_authority, loop_authority = source_hub, 2 * source_hub + loop_hub
        source_hub = 2 * loop_authority + 2 * leaf_authority
        loop_hub = loop_authority
    hub_total = source_hub + loop_hub
    authority_total = loop_authority + 2 * leaf_authority
    return [
        ("a/1", source_hub / hub_total, 0.0),
        ("b/1", loop_hub / hub_total, loop_authority / authority_total),
        *((page, 0.0, leaf_authority / authority_total) for page in ("a/2", "b/2")),
    ]


def march_local(day):
    return march_utc(day).astimezone().replace(tzinfo=None)


NEIGHBOURING_WORDS = ["x y y z", "y x x z", "z x y w", "w z"]
FINAL_RANKS = expected_ranks_after()
BASE = FINAL_RANKS["a/1"]
LEAF = FINAL_RANKS["a/2"]
LOOP = FINAL_RANKS["b/1"]
TRUSTED_RANKS = {
    "a/1": BASE,
    "b/1": compute_self_loop_rank(0.85 * 1.5, 0.85 * BASE / 2),
} | dict.fromkeys(["a/2", "b/2"], 0.85 * BASE / 4)

EXPECTED = {
    ranks.pagerank_trace: list(expected_trace()),
    ranks.pagerank_normalized: expected_normalized_ranks(),
    ranks.pagerank_warm_start: list(
        expected_ranks_after(first_credit=2 / 2 + 0.25).items()
    ),
    ranks.pagerank_trusted_share: [
        (p, r, TRUSTED_RANKS[p], TRUSTED_RANKS[p] / r) for p, r in FINAL_RANKS.items()
    ],
    ranks.pagerank_sites: [("a", 0.075), ("b", 0.075 * 1.85)],
    ranks.pagerank_from_pairs: [
        ("x", 0.05),
        ("y", 0.05 + 0.085 / 3),
        ("z", 0.05 + 0.0425 / 3),
    ],
    ranks.pagerank_damping_sweep: [
        (pct, *row)
        for pct in (50, 85, 95)
        for row in expected_ranks_after(10, pct / 100).items()
    ],
    ranks.rank_movers: [("a/1", 1, 3, -2), ("b/1", 2, 1, 1), ("b/2", 2, 2, 0)],
    ranks.rank_contributors: [
        ("b/1", 1, "a/1", 2.25, 2.5),
        ("b/1", 2, "b/1", 0.25, 2.5),
        ("c", 1, "a/1", 0.25, 0.25),
    ],
    ranks.site_rank_totals: [("a", 1, 2.0, 0.8, "a/1"), ("b", 2, 0.5, 0.2, "b/1")],
    ranks.top_pages_per_site: [
        ("a", 1, "a/2", LEAF),
        ("a", 2, "a/1", BASE),
        ("b", 1, "b/1", LOOP),
        ("b", 2, "b/2", LEAF),
    ],
    links.hubs_and_authorities: expected_hits_scores(),
    links.adjacency_audit: [(2, 4, 3, 1, 1, 1, 1, 6, 1, 1)],
    links.page_degrees: [
        ("a/1", True, 4, 0, 0),
        ("a/2", True, 0, 1, 1),
        ("b/1", True, 1, 3, 2),
        ("b/2", False, 0, 1, 1),
    ],
    links.crawl_common_links: [
        ("a/1", 1, 3, 1),
        ("a/2", 0, 0, 0),
        ("b/1", 1, 0, 0),
        ("b/2", 0, 0, 0),
    ],
    links.broken_link_targets: [("b/2", 1, 1, BASE / 4)],
    links.link_history: [
        ("p", "r", march_local(1), march_local(2), 1),
        ("p", "q", march_local(1), march_local(3), 2),
        ("p", "q", march_local(4), None, 1),
    ],
    words.common_word_pairs: [("x", "y", 1)],
    words.common_words_by_site: [
        ("a", 1, "x", 2),
        ("a", 2, "y", 1),
        ("a", 3, "z", 1),
        ("b", 1, "x", 1),
    ],
    words.common_words_growth: [
        (march_utc(1).date(), 0, 0),
        (march_utc(2).date(), 3, 3),
        (march_utc(3).date(), 3, 5),
    ],
    words.stopword_effect: [("the", 2, True, 1, 1), ("x y", 1, False, 0, 0)],
    words.stopword_candidates: [("x", 2, 3), ("y", 2, 1), ("z", 1, 1)],
    pages.common_words_rank_weighted: [
        ("x", BASE + 2 * LEAF),
        ("y", BASE),
        ("z", BASE),
    ],
    pages.ranked_search: [
        *((search_id, 1, "a/1", 2.0) for search_id in (1, 2)),
        *((search_id, 2, "b/1", 0.25) for search_id in (1, 2)),
        (2, 3, "b/2", 0.25),
        (2, 4, "a/2", 0.0),
    ],
    pages.linked_pages_common_words: [
        ("a/1", "b/1", 2, 2),
        ("a/1", "b/2", 1, 1),
        ("a/1", "a/2", 1, 1),
    ],
    pages.word_graph_rank: list(brute_force.pagerank(NEIGHBOURING_WORDS).items()),
    pages.word_index: [
        ("x", "a/1", 3, 4, 0.0),
        *(("x", page, 1, 4, 0.0) for page in ("a/2", "b/1", "b/2")),
        ("y", "a/1", 2, 2, 2 * math.log(2)),
        ("y", "b/1", 1, 2, math.log(2)),
        ("z", "a/1", 2, 1, 2 * math.log(4)),
        ("w", "b/2", 1, 1, math.log(4)),
    ],
}


@pytest.fixture(scope="module")
def worked_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_worked_example(spark, worked_tables, query):
    assert_same_rows(collect_rows(query(spark, worked_tables)), EXPECTED[query])
