"""Check that approximate queries stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lexigraph.operators.links.neighbourhoods import find_related_pages
from lexigraph.operators.links.rank_reports import get_max_ranks
from lexigraph.operators.words.sketches import find_frequent_common_words
from lexigraph.queries import links, ranks, words
from lexigraph.sources.tables import Tables
from tests import brute_force
from tests.frames import adjacency, collect_by_key, collect_rows, create_string_df
from tests.small_tables import write_tables


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request, tmp_path):
    if request.param == "empty":
        return write_tables(tmp_path, {})
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")


def iter_dated_words(tables_dir):
    stopwords = set(brute_force.read_table_lines(tables_dir, "stopword_lines"))
    for side, table_name in enumerate(("corpus_left", "corpus_right")):
        for row in brute_force.table(tables_dir, table_name):
            for word in brute_force.words(row["text"], stopwords):
                yield side, row["written_at"], word


def load_adjacency_lists(tables_dir):
    return brute_force.build_adjacency_lists(
        brute_force.read_table_lines(tables_dir, "adjacency_lines")
    )


def nearly_all_true(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) >= 0.98 * len(outcomes)


def test_vocabulary_overlap(spark, folder):
    vocab_by_period = defaultdict(lambda: (set(), set()), all=(set(), set()))
    for side, written_at, word in iter_dated_words(folder):
        vocab_by_period["all"][side].add(word)
        if written_at:
            vocab_by_period[written_at.date().isoformat()][side].add(word)
    result = collect_by_key(words.approx_vocabulary_overlap(spark, folder))
    assert result.keys() == vocab_by_period.keys()
    for period, (left, right) in vocab_by_period.items():
        *sizes, n_shared = result[period]
        assert sizes == pytest.approx(
            [len(left), len(right), len(left | right)], rel=0.04
        )
        assert n_shared == pytest.approx(
            len(left & right), abs=0.04 * len(left | right)
        )


def test_frequent_common_words(spark, folder):
    counts = Counter(), Counter()
    for side, _, word in iter_dated_words(folder):
        counts[side][word] += 1
    total = counts[0].total() + counts[1].total()
    common_counts = counts[0] & counts[1]
    result = collect_by_key(words.approx_frequent_common_words(spark, folder))
    assert result.keys() >= {
        word for word, n in common_counts.items() if n >= total / 5_000
    }
    for word, (estimate, n_tokens) in result.items():
        assert n_tokens == total
        assert common_counts[word] >= total / 10_000
        assert abs(estimate - common_counts[word]) <= total / 20_000


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    lines = [f"rare{n} odd{n} {'often' if n % 10 else 'enough'}" for n in range(5_000)]
    corpus = create_string_df(spark, "text", [*lines, *["seldom"] * 140])
    result = collect_by_key(find_frequent_common_words(corpus, corpus, one_in=100))
    total = 2 * (3 * 5_000 + 140)
    assert result == {
        word: (pytest.approx(n, abs=total / 400), total)
        for word, n in (("often", 4_500), ("enough", 500))
    }


def test_rank_percentiles(spark, folder):
    exact = sorted(
        collect_by_key(get_max_ranks(Tables(spark, folder).rank_state())).values()
    )
    result = sorted(collect_rows(ranks.approx_rank_quantiles(spark, folder)))
    assert [pct for pct, _, _ in result] == (list(range(1, 100)) if exact else [])
    assert [cutoff for _, cutoff, _ in result] == sorted(
        cutoff for _, cutoff, _ in result
    )
    tolerance = 0.001 * len(exact) + 1
    for pct, cutoff, n_pages in result:
        first = bisect_left(exact, cutoff) + 1
        last = bisect_right(exact, cutoff)
        assert n_pages == len(exact) and first <= last
        assert first - tolerance <= pct * n_pages / 100 <= last + tolerance


def test_supporters(spark, folder):
    in_links = brute_force.reverse_graph(load_adjacency_lists(folder))
    exact = {
        page: len(brute_force.compute_hop_distances(in_links, page, limit=3)) - 1
        for page in in_links
    }
    result = collect_by_key(links.approx_page_supporters(spark, folder))
    assert result.keys() == exact.keys()
    assert all((result[page] == 0) == (n == 0) for page, n in exact.items())
    assert nearly_all_true(
        abs(result[page] - n) <= 0.15 * n for page, n in exact.items() if n
    )


def test_related_pages(spark, folder):
    adjacency_lists = load_adjacency_lists(folder)
    origins = {
        row["page"] for row in brute_force.table(folder, "page_reviews") if row["spam"]
    }
    exact = (
        0.15
        * brute_force.compute_expected_visits(adjacency_lists)
        .loc[sorted(origins & adjacency_lists.keys())]
        .stack()
    )
    rows = collect_rows(links.approx_related_pages(spark, folder))
    result = {(origin, page): score for origin, page, score in rows}
    assert len(result) == len(rows)
    assert all(score >= 0.02 for score in result.values())
    assert nearly_all_true(
        s == pytest.approx(exact[p], abs=0.01, rel=0.2) for p, s in result.items()
    )
    assert nearly_all_true(pair in result for pair in exact[exact >= 0.03].index)


def test_related_pages_follow_long_paths_ending_in_self_loops(spark):
    lines = [f"{n}-{i}\t{n}-{min(i + 1, n)}" for n in (0, 10, 19) for i in range(n + 1)]
    origins = ["0-0", "10-0", "19-0"]
    exact = (
        0.15
        * brute_force.compute_expected_visits(brute_force.build_adjacency_lists(lines))
        .loc[origins]
        .stack()
    )
    rows = collect_rows(
        find_related_pages(
            adjacency(spark, lines), create_string_df(spark, "page", origins)
        )
    )
    result = {(origin, page): score for origin, page, score in rows}
    assert result == pytest.approx(exact[exact >= 0.02].to_dict(), abs=0.005)


def test_related_pages_handle_adjacency_lists_split_across_rows(spark, monkeypatch):
    lines = ["\t".join(["hub", *(f"p{n}" for n in range(8))]), "p7\tend"]
    expected = {"hub": 0.5, **{f"p{n}": 1 / 32 for n in range(8)}, "end": 1 / 64}
    monkeypatch.setattr("lexigraph.operators.links.neighbourhoods.EXITS_PER_ROW", 3)
    origins = create_string_df(spark, "page", ["hub"])
    result = find_related_pages(
        adjacency(spark, lines), origins, min_score=0.015, damping=0.5
    )
    assert collect_by_key(result.drop("origin")) == expected
