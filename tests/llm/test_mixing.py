"""Test source mixing against reference targets computed by iteratively redistributing the excess."""

import math
import random
from collections import Counter

import pytest

from lexigraph.llm import mixing, queries
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm.corpora import has_no_python_udfs, with_conflicting_columns, split_words

SCHEMA = "doc_id long, text string, source string"


def reference_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def build_recipe(docs):
    return mixing.build_cyclic_recipe(mixing.document_sizes(docs))


@pytest.mark.usefixtures("as_if_large")
def test_sampled_source_sizes_are_close_to_targets(spark):
    rng = random.Random(1)
    counts = {
        "hot": 3000,
        "b": 40,
        "B": 700,
        None: 500,
        "\U0001f600": 250,
        "～": 900,
        "": 9,
    }
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [(n, "w " * rng.randint(1, 9), source) for n, source in enumerate(sources)]
    rows += [(-1, None, "wordless"), (-2, " \x0b", "hot")]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_redistributed_targets(sizes)

    recipe = build_recipe(docs)
    mixed_df = mixing.mix_documents(docs, recipe)
    report = collect_by_key(
        mixing.build_mix_report(mixing.document_sizes(docs), recipe)
    )

    assert mixed_df.columns == docs.columns and has_no_python_udfs(mixed_df)
    assert len(report) == len(rows)
    sampled_sizes = Counter()
    for size, source_size, target, n_words, n_copies, source in report.values():
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert n_words == size * n_copies and n_copies <= 3
        assert abs(n_copies - target / max(source_size, 1)) < 1
        sampled_sizes[source] += n_words
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    output_counts = Counter(
        row[0]
        for row in collect_rows(mixing.mix_documents(docs.repartition(3), recipe))
    )
    assert output_counts == {doc_id: row[4] for doc_id, row in report.items() if row[4]}


def test_each_seed_samples_at_the_rate_and_seed_closest_to_target_is_chosen(spark):
    rng = random.Random(2)
    rows = [(n, "a", int(rng.paretovariate(1.0))) for n in range(2000)]
    sizes_df = create_df(spark, rows, "doc_id long, source string, size long")
    total_size = sum(size for _, _, size in rows)
    schema = "source string, source_size long, target double, rate double"
    rates_df = create_df(spark, [("a", total_size, 1.3 * total_size, 1.3)], schema)

    def mix_with_seeds(seeds):
        return sorted(
            collect_rows(
                mixing.mix_documents(
                    sizes_df, mixing.with_best_seeds(rates_df, sizes_df, seeds)
                )
            )
        )

    samples = [mix_with_seeds([seed]) for seed in range(4)]
    assert [len(sample) for sample in samples] == pytest.approx(
        [1.3 * len(rows)] * 4, rel=0.03
    )
    closest = min(
        samples,
        key=lambda sample: abs(sum(size for _, _, size in sample) - 1.3 * total_size),
    )
    assert mix_with_seeds(range(4)) == closest


def test_rows_with_duplicate_ids_are_reported_separately(spark):
    rows = [
        (1, "a", 2),
        (1, "a", 2),
        (1, "a", 5),
        (1, "b", 100),
        (None, "a", 1),
        (2, "b", 100),
    ]
    sizes_df = create_df(spark, rows, "doc_id long, source string, size long")
    schema = "source string, source_size long, target double, rate double, seed int"
    recipe = create_df(
        spark, [("a", 10, 30.0, 3.0, 0), ("b", 200, 0.0, 0.0, 0)], schema
    )
    report = mixing.build_mix_report(sizes_df, recipe).select(
        "doc_id", "source", "size", "taken"
    )
    assert Counter(collect_rows(report)) == Counter(
        (*row, 3 * row[2] * (row[1] == "a")) for row in rows
    )


def test_sampling_rates_with_custom_weights_and_share(spark):
    rows = [("a", 100, 1.0), ("b", 10, 3.0), ("c", 90, 0.0), ("d", 0, None)]
    weights_df = create_df(
        spark, rows, "source string, source_size long, weight double"
    )
    assert collect_by_key(
        mixing.compute_sampling_rates(weights_df, share=0.5, max_repeats=2)
    ) == {
        "a": (100, 80.0, 0.8),
        "b": (10, 20.0, 2.0),
        "c": (90, 0.0, 0.0),
        "d": (0, 0.0, 0.0),
    }


def test_single_source_is_unchanged(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, "w " * 200_000, None),
    ]
    docs = create_df(spark, rows, SCHEMA)
    assert Counter(
        collect_rows(mixing.mix_documents(docs, build_recipe(docs)))
    ) == Counter(rows)


def test_empty_input(spark):
    docs = create_df(spark, [], SCHEMA)
    assert mixing.mix_documents(docs, build_recipe(docs)).isEmpty()


def test_query_reports_every_document(spark, tiny_tables):
    report = queries.source_mix(spark, tiny_tables).collect()
    assert len(report) == queries.read_table(spark, tiny_tables, "documents").count()
    targets = reference_redistributed_targets(
        {row.source: row.source_size for row in report}
    )
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    texts = collect_by_key(
        queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    for row in report:
        size = len(split_words(texts[row.doc_id]))
        rate = targets[row.source] / row.source_size
        assert row.taken in (size * math.floor(rate), size * math.ceil(rate))
