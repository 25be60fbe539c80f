"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from lexigraph.llm import queries, simhash
from lexigraph.llm.bk_trees import Forest
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm.corpora import create_documents_df, generate_text, split_words


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        for member in frontier:
            neighbours = [
                other
                for other in fingerprints
                if other not in components
                and (fingerprints[member] ^ fingerprints[other]).bit_count() <= 3
            ]
            components |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return components


def generate_clustered_fingerprints(rng, n):
    fingerprints = [rng.getrandbits(64) for _ in range(n // 10)]
    while len(fingerprints) < n:
        base = (
            fingerprints[0] if len(fingerprints) % 3 == 0 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    return fingerprints


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    fingerprints = [
        *generate_clustered_fingerprints(random.Random(radius), 400),
        0,
        2**64 - 1,
    ]
    keys = np.arange(len(fingerprints)) // 150
    forest = Forest.grow(keys, to_signed_int64(fingerprints))
    actual = [
        (probe, int(forest.fingerprints.view(np.uint64)[node]))
        for batch in forest.search(keys, to_signed_int64(fingerprints), radius)
        for probe, node in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        (probe, fingerprints[node])
        for probe, node in itertools.product(range(len(fingerprints)), repeat=2)
        if keys[probe] == keys[node]
        and (fingerprints[probe] ^ fingerprints[node]).bit_count() <= radius
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**9, 10**12])
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(n_fingerprints):
    masks = simhash.build_key_masks(n_fingerprints, 3)
    assert len(masks) <= 20
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_shards_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_NODES", 64)
    fingerprints = generate_clustered_fingerprints(random.Random(5), 600)
    fingerprints_df = create_df(
        spark,
        enumerate(to_signed_int64(fingerprints).tolist()),
        "doc_id long, fingerprint long",
    )
    clusters_df = simhash.cluster_fingerprints(fingerprints_df).drop("fingerprint")
    assert collect_by_key(clusters_df) == reference_components(
        dict(enumerate(fingerprints))
    )


def test_fingerprints_of_edge_case_texts(spark):
    texts = [None, "", "\x0b", "one", "One TWO", "É b c", "a b a b a", "a b c d e"]
    texts.append(generate_text(random.Random(0), 30_000))
    rows = [*enumerate(texts), (6, texts[6]), (None, "x")]
    expected = to_signed_int64([reference_fingerprint(text) for text in texts]).tolist()
    assert collect_by_key(
        simhash.fingerprints(create_documents_df(spark, rows))
    ) == dict(enumerate(expected))


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(1)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 50)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (3, other_text),
        (3, other_text),
        (7, ""),
        (6, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [2, 3, 6]


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    texts = [
        "alpha beta gamma delta",
        "wholly other words stand here",
        "a third text, and no copy",
    ]
    rows = [
        *((1, text) for text in texts),
        (1, texts[0].upper()),
        (0, texts[2]),
        (2, texts[1]),
    ]
    deduplicated_rows = simhash.drop_near_duplicates(
        create_documents_df(spark, rows)
    ).collect()
    expected = [(0, texts[2]), (1, texts[0]), (1, texts[1])]
    assert (
        sorted((row.doc_id, row.text.lower()) for row in deduplicated_rows) == expected
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    texts = collect_by_key(
        queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert collect_by_key(queries.simhash_groups(spark, tiny_tables)) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    }
