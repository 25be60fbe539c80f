"""Test approximate nearest neighbour search against brute-force cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigraph.llm import neighbours, queries
from lexigraph.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tests.calls import spy_on
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors):
    """Validate the ranks and scores of the search results and return recall@5."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()), float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits = []
    for query_id, query in zip(
        ids[ids % 50 == 0], unit_vectors[ids % 50 == 0], strict=True
    ):
        cosines = dict(zip(ids, unit_vectors @ query, strict=True))
        del cosines[query_id]
        rows = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert all(
            math.isclose(score, cosines[vec_id], abs_tol=1e-12)
            for _, vec_id, score in rows
        )
        hits += [score >= sorted(cosines.values())[-5] - 1e-12 for _, _, score in rows]
    return np.mean(hits)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.usefixtures("as_if_large")
def test_recall_across_many_blocks_with_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 100 * 400)
    points = np.random.default_rng(0).normal(size=(1500, 100))
    points[1000:] = points[1]
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_df(spark, vectors.items(), SCHEMA)
    index = neighbours.build_index(embeddings)
    results = collect_rows(index.search(embeddings.filter("vec_id % 50 = 0")))
    assert validate_and_compute_recall(results, vectors) >= 0.9
    assert index.probes < 2 ** index.sizes.first().n_bits / 10
    assert sorted(row[2] for row in results if row[0] == 1000) == [
        1,
        1001,
        1002,
        1003,
        1004,
    ]


def test_shallow_probes_are_a_prefix_of_the_full_probe_sequence():
    vectors = np.random.default_rng(0).normal(size=(5, 70))
    hasher = CrossPolytopeHash(n_tables=2)
    all_buckets = hasher.cells(vectors, 15, 2**15)
    assert all(sorted(cells.ravel()) == [*range(2**16)] for cells in all_buckets)
    for depth in (1, 20):
        assert (hasher.cells(vectors, 15, depth) == all_buckets[:, :, :depth]).all()


def test_search_expands_beyond_probed_buckets_only_with_too_few_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 66 * 10)
    visits = spy_on(monkeypatch, neighbours.NeighbourIndex, "_visits")
    points = np.random.default_rng(1).normal(size=(2100, 64))
    embeddings = create_df(spark, enumerate(points.tolist()), SCHEMA)
    index = neighbours.build_index(
        embeddings, tuning_vectors=1, hashing=CrossPolytopeHash(1)
    )
    results_df = replace(index, probes=1).search(embeddings.filter("vec_id % 50 = 0"))
    assert results_df.count() == 5 * 42 and index.sizes.first().n_bits == 8
    first_pass, second_pass = (
        collect_by_key(df.groupBy("query_id").count().dropna()) for df in visits
    )
    entries_df = index.blocks.select(F.inline(F.arrays_zip("ids", "cells")), "block")
    locations = collect_by_key(entries_df)
    candidate_blocks = {
        n: [block for cell, block in locations.values() if cell == locations[n][0]]
        for n in first_pass
    }
    assert first_pass == {
        query_id: len(set(blocks)) for query_id, blocks in candidate_blocks.items()
    }
    assert second_pass.keys() == {
        query_id for query_id, blocks in candidate_blocks.items() if len(blocks) <= 5
    }


@pytest.mark.usefixtures("as_if_large")
def test_probes_are_computed_once_and_emitted_as_one_list_per_page(spark, monkeypatch):
    n_rows, n_cells = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_probes = neighbours._probes

    def counting_probes(*args):
        for batch in original_probes(*args):
            n_rows.add(len(batch))
            n_cells.add(sum(map(np.size, batch.columns[-1].to_pylist())))
            yield batch

    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(500, 16)).tolist()))
    embeddings = create_df(spark, vectors.items(), SCHEMA)
    query_df = embeddings.filter("vec_id % 50 = 0")
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 49 * 100)
    single_page_results = collect_rows(
        neighbours.build_index(embeddings).search(query_df)
    )
    monkeypatch.setattr(neighbours, "PAGE_ENTRIES", 6_000, raising=False)
    monkeypatch.setattr(neighbours, "_probes", counting_probes)
    index = neighbours.build_index(embeddings)
    results = collect_rows(index.search(query_df))
    assert (
        sorted(results) == sorted(single_page_results)
        and validate_and_compute_recall(results, vectors) >= 0.9
    )
    assert (n_rows.value, n_cells.value) == (10 * 3, 10 * 32 * index.probes)


def test_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [-1e300, 0.0]), (2, [0.0, 1e-300]), (2, [0.0, 1e-300])]
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=50),
    ]
    embeddings = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    results_df = neighbours.build_index(embeddings).search(
        embeddings.filter("vec_id IN (0, 3, 50)")
    )
    assert sorted(collect_rows(results_df)) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_input(spark):
    embeddings = create_df(spark, [], SCHEMA)
    assert neighbours.build_index(embeddings).search(embeddings).isEmpty()


def test_query_recall(spark, tiny_tables):
    vectors = collect_by_key(
        queries.read_table(spark, tiny_tables, "embeddings").drop("label")
    )
    assert (
        validate_and_compute_recall(
            collect_rows(queries.nearest_neighbours(spark, tiny_tables)), vectors
        )
        >= 0.9
    )
