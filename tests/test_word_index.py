"""Test that postings are shuffled once, even if the vocabulary is too large to broadcast."""

import math

from lexigraph.jobs.word_index import postings
from lexigraph.plans import skew
from tests.frames import create_df, collect_rows
from tests.test_plan_shapes import operators


def test_postings_are_counted_and_sorted_in_one_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    rows = [(f"p{n}", f"all all half{n // 2} own{n}") for n in range(8)]
    index = postings(create_df(spark, rows, "page string, text string"))
    assert operators(index).count("Exchange") == 1
    expected = sorted(
        (word, f"p{n}", term_freq, n_pages)
        for n in range(8)
        for word, term_freq, n_pages in (
            ("all", 2, 8),
            (f"half{n // 2}", 1, 2),
            (f"own{n}", 1, 1),
        )
    )
    actual = collect_rows(index)
    assert [row[:4] for row in actual] == expected
    assert all(
        math.isclose(weight, term_freq * math.log(8 / n_pages))
        for *_, term_freq, n_pages, weight in actual
    )
