"""Test run detection by internal pattern matching against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexigraph.llm.periodic_runs import collapse_runs, find_runs
from lexigraph.llm.queries import summarize_runs
from lexigraph.llm.suffix_arrays import NO_POSITION, SuffixArray, WaveletTree
from tests.frames import collect_by_key, collect_rows
from tests.llm.corpora import create_documents_df, generate_text, sha256, split_words


def find_runs_brute_force(words, min_repeats=4, min_length=6):
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        start = boundaries[::2]
        length = boundaries[1::2] - boundaries[::2] + period
        is_run = length >= max(min_length, min_repeats * period)
        for span in zip(start[is_run].tolist(), length[is_run].tolist(), strict=True):
            period_by_span.setdefault(span, period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped_positions)


def find_actual_runs(symbols, min_repeats, min_length):
    start, end, period = find_runs(np.array([*symbols, -1]), min_repeats, min_length)
    return list(zip(start, end - start, period, strict=True))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("size", [1, 63, 64, 65, 300])
def test_range_successors(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    lower_bounds = rng.integers(0, 3 * size, 500)
    low, high = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0)
    expected = [
        min(
            (value for value in values[start:end] if value >= bound),
            default=NO_POSITION,
        )
        for start, end, bound in zip(low, high, lower_bounds, strict=True)
    ]
    assert WaveletTree(values).successor(low, high, lower_bounds).tolist() == expected


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    lambda inner: st.builds(
        lambda a, b, n: (a + b)[:40] * n, inner, inner, st.integers(1, 9)
    ),
)


@settings(max_examples=400, deadline=None)
@given(st.lists(nested_repeats, max_size=3), st.integers(3, 6), st.integers(1, 8))
def test_nested_runs(parts, min_repeats, min_length):
    symbols = sum(parts, [])
    expected = find_runs_brute_force(symbols, min_repeats, min_length)
    assert find_actual_runs(symbols, min_repeats, min_length) == expected


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_runs_with_internally_periodic_blocks(min_repeats):
    for inner_period in (1, 2, 3):
        for length in range(8, 70, 3):
            pattern = [n % inner_period for n in range(length)] + [9]
            symbols = []
            for shift in range(0, length, 5):
                symbols += [10 + shift] + (
                    pattern[shift:] + pattern[:shift]
                ) * min_repeats
            expected = find_runs_brute_force(symbols, min_repeats, 1)
            assert find_actual_runs(symbols, min_repeats, 1) == expected


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a\tA\x0b" * 4, "x " * 9, "é é " * 4]
    texts += ["a a a", "a a a", f"{'long' * 9000} " * 6, "a b " * 4 + "b " * 5]
    texts += [generate_text(rng, rng.randrange(300), vocabulary=2) for _ in range(100)]
    rows = [*enumerate(texts), (4, texts[4])]
    runs_per_doc = [find_runs_brute_force(split_words(text)) for _, text in rows]
    expected = [
        (doc_id, len(split_words(text)), runs, collapsed(split_words(text), runs))
        for (doc_id, text), runs in zip(rows, runs_per_doc, strict=True)
    ]
    result = collapse_runs(create_documents_df(spark, [*rows, (None, "a " * 9)]))
    assert sorted(collect_rows(result)) == sorted(expected)


def test_very_long_texts(spark):
    passage = " ".join(f"w{n}" for n in range(50_000))
    docs = create_documents_df(
        spark, [(1, "no " * 300_000), (2, f"first {f'{passage} ' * 4} w0 last")]
    )
    assert collect_by_key(collapse_runs(docs).drop("n_words")) == {
        1: ([(0, 300_000, 1)], "no"),
        2: ([(1, 200_001, 50_000)], f"first {passage} last"),
    }


def test_summary_reports_first_run_when_lengths_tie(spark):
    docs = create_documents_df(
        spark, [(1, "x " + "a b " * 4 + "a " + "c " * 9), (2, None)]
    )
    assert collect_by_key(summarize_runs(collapse_runs(docs))) == {
        1: (2, 1, 9, 2, 4500, sha256("1,9,2\n10,9,1\n"), sha256("x a b c")),
        2: (0, None, None, None, None, sha256(""), sha256("")),
    }


def test_empty_input(spark):
    assert collapse_runs(create_documents_df(spark, [])).isEmpty()
