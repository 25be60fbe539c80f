"""Check that word overlap between linked pages equals the intersection of their bags of words."""

import random
from collections import Counter, defaultdict

import pytest

from lexigraph.operators import pages
from lexigraph.operators.pages import compute_link_word_overlap
from tests import brute_force
from tests.calls import spy_on
from tests.frames import adjacency, create_df, collect_rows, create_string_df


@pytest.mark.parametrize("large", [False, True])
def test_link_overlap_across_page_sizes(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng, stopwords = random.Random(0), ["the"]
    rows = [("blank", None), ("stopped", "the the"), (None, "w1"), ("apart", "x y x")]
    for n_distinct in (1, 7, 999, 1_000, 1_001, 2_500):
        words = [f"w{n}" for n in rng.sample(range(3_000), n_distinct)]
        repeated_words = [*rng.choices(words, k=n_distinct), "the"]
        rows += [(f"p{n_distinct}", " ".join(line)) for line in (words, repeated_words)]
    page_names = [*dict.fromkeys(page for page, _ in rows if page), "wordless"]
    lines = ["\t".join([page, *page_names, page_names[-2]]) for page in page_names]

    bags = defaultdict(Counter)
    for page, text in rows:
        bags[page].update(brute_force.words(text, stopwords))
    nonempty_pages = [page for page in page_names if bags[page]]
    shared_words = {
        (src, dst): bags[src] & bags[dst]
        for src in nonempty_pages
        for dst in nonempty_pages
        if src != dst
    }

    corpus = create_df(spark, rows, "page string, text string")
    overlap = compute_link_word_overlap(
        corpus, create_string_df(spark, "word", stopwords), adjacency(spark, lines)
    )
    assert sorted(collect_rows(overlap)) == sorted(
        (*link, len(bag), bag.total()) for link, bag in shared_words.items()
    )


def test_short_pages_are_intersected_in_one_row_per_link(spark, monkeypatch):
    monkeypatch.setattr(pages, "COUNTED_BYTES", 25)
    intersections = spy_on(monkeypatch, pages, "_intersected")
    rows = [("a", "x x x y z"), ("b", "x x y y"), ("b", "w w v"), ("c", "u")]
    corpus = create_df(spark, rows, "page string, text string")
    overlap = compute_link_word_overlap(
        corpus, None, adjacency(spark, ["a\tb\tc", "b\ta"])
    )
    expected = [("a", "b", 2, 3), ("a", "c", 0, 0), ("b", "a", 2, 3)]
    assert (
        sorted(collect_rows(overlap))
        == sorted(collect_rows(intersections[0]))
        == expected
    )
