"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, so any number of copies becomes one node. The bits are split
into bands. Two fingerprints within the radius differ in at most that many bands, so they share a
key for at least one combination of bands (Manku et al., 2007). Keys are partitioned into shards,
and each shard builds one tree per key. An oversized shard builds its trees in several blocks, each
joined with all of the shard's probes, so no edge is missed. Each task emits only the edges needed
to preserve connectivity rather than every matching pair.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrays import (
    to_list_array,
    flatten_list_column,
    iter_single_row_batches,
)
from lexigraph.llm.bk_trees import Forest
from lexigraph.llm.documents import (
    WORD_PATTERN,
    ascii_lower,
    select_texts_with_id,
    exclude_documents,
)
from lexigraph.llm.shards import join_blocks_with_queries, shard_count, with_blocks
from lexigraph.operators.links.components import find_component_leaders
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.skew import size_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_NODES = 2**15

# Use more bands, and thus longer keys, once random key collisions would make trees this large.
_RANDOM_COLLISION_NODES = 256
_BITS = 64
_FOREST_SCHEMA = (
    "shard long, block long, "
    "keys array<long>, fingerprints array<long>, numbers array<int>, edges array<int>"
)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, the bitwise majority of each text's shingle hashes.

    Shingles are consecutive words, ASCII-lowercased and hashed with XXH64 (seed 42). A text with
    too few words forms a single shingle; a null text or one with no words has fingerprint 0. Rows
    are deduplicated on ID and text, so different texts with the same ID each produce a row. Rows
    with a null ID are dropped. Texts may be any length, other columns are ignored, and empty input
    gives an empty result.
    """
    return _compute_keyed_fingerprints(docs, shingle_words).drop("text_key")


def _compute_keyed_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    words = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingle = F.concat_ws(" ", F.slice("words", "start", shingle_words))
    hashes = (
        select_texts_with_id(docs)
        .select("doc_id", F.xxhash64("text").alias("text_key"), words)
        .withColumn("start", F.explode_outer(starts))
        .withColumn("h", F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0))
    )
    # Each sum packs the counters for two bit positions into its upper and lower halves.
    half = _BITS // 2
    vote_sums = [
        F.sum(F.shiftright("h", bit).bitwiseAND(1 << half | 1)).alias(f"votes_{bit}")
        for bit in range(half)
    ]

    def majority_bit(bit: int) -> Column:
        votes = F.shiftright(f"votes_{bit % half}", bit - bit % half).bitwiseAND(
            (1 << half) - 1
        )
        return F.shiftleft((votes * 2 > F.col("n")).cast("long"), bit)

    fingerprint = reduce(
        lambda acc, x: acc.bitwiseOR(x), map(majority_bit, range(_BITS))
    )
    vote_counts = hashes.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("n"), *vote_sums
    )
    return vote_counts.select("doc_id", "text_key", fingerprint.alias("fingerprint"))


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError("the distance must be less than half of the bits")
    fingerprints_df = fresh_table(fingerprints_df.select("doc_id", "fingerprint"))
    distinct_df = fresh_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = fresh_table(
        _build_similarity_edges(
            distinct_df.select("fingerprint"), max_distance
        ).distinct()
    )
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    leaders = find_component_leaders(vertices, edges).toDF("fingerprint", "leader")
    connected = fresh_table(leaders.join(distinct_df, "fingerprint"))
    min_ids = fresh_table(
        connected.groupBy("leader").agg(F.min("first_id").alias("smallest"))
    )
    assignments = size_aware_join(connected, min_ids, ["leader"]).select(
        "fingerprint", "smallest"
    )
    components = fresh_table(
        distinct_df.join(assignments, "fingerprint", "left").select(
            "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
        )
    )
    release_tables(distinct_df, edges, connected, min_ids)
    return size_aware_join(fingerprints_df, components, ["fingerprint"]).select(
        *fingerprints_df.columns, "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` rows. See ``fingerprints`` for edge cases."""
    return cluster_fingerprints(fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, with all its columns.

    Different texts with the same ID are separate documents, ordered by hash.
    """
    fingerprints_df = _compute_keyed_fingerprints(docs, shingle_words)
    fingerprints_df = fingerprints_df.withColumn(
        "doc_id", F.struct("doc_id", "text_key")
    )
    duplicates = cluster_fingerprints(fingerprints_df, max_distance).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_documents(docs, duplicates.select("doc_id.*"), F.xxhash64)


def build_key_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any ``radius`` differing bits are masked out by one."""
    key_bits = min((n_fingerprints // _RANDOM_COLLISION_NODES).bit_length(), _BITS // 2)
    n_bands = next(
        n for n in itertools.count(radius + 1) if _BITS * (n - radius) >= key_bits * n
    )
    bands = [
        sum(1 << bit for bit in range(band, _BITS, n_bands)) for band in range(n_bands)
    ]
    masks = map(sum, itertools.combinations(bands, n_bands - radius))
    return [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]


def _build_similarity_edges(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return ``(src, dst)`` edges that give the same components as all pairs within ``radius``."""
    n_fingerprints = distinct_df.count()
    masks = build_key_masks(n_fingerprints, radius)
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    n_shards = shard_count(
        distinct_df.sparkSession, n_fingerprints * len(masks), BLOCK_NODES // 2
    )
    nodes = distinct_df.withColumn("key", F.explode(F.array(*keys))).withColumn(
        "shard", F.pmod("key", F.lit(n_shards))
    )
    blocks = with_blocks(nodes, "shard", "fingerprint", BLOCK_NODES)
    forests = checkpoint(
        blocks.groupBy("shard", "block").applyInArrow(_build_forest, _FOREST_SCHEMA)
    )
    probes = forests.select(
        "shard",
        "block",
        F.col("keys").alias("probe_keys"),
        F.col("fingerprints").alias("probes"),
    )
    trees = forests.withColumnRenamed("block", "guest")
    return (
        join_blocks_with_queries(probes, trees, "shard")
        .filter(F.col("guest") <= F.col("block"))
        .mapInArrow(partial(_probe_forest, radius), "src long, dst long")
    )


def _build_forest(block: pa.Table) -> pa.Table:
    forest = Forest.grow(block["key"].to_numpy(), block["fingerprint"].to_numpy())
    offsets = np.array([0, len(block)])
    list_columns = {
        name: to_list_array(offsets, values)
        for name, values in forest._asdict().items()
    }
    return pa.table(
        {name: block[name][:1] for name in ("shard", "block")} | list_columns
    )


def _probe_forest(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each probe block and forest, link every fingerprint to the smallest in its component."""
    for row in iter_single_row_batches(batches):
        forest = Forest(*(flatten_list_column(row, name) for name in Forest._fields))
        probes = flatten_list_column(row, "probes")
        vertices, vertex_ids = np.unique(
            np.append(probes, forest.fingerprints), return_inverse=True
        )
        roots = np.arange(len(vertices))
        for probe_indices, node_indices in forest.search(
            flatten_list_column(row, "probe_keys"), probes, radius
        ):
            roots = _union_components(
                roots, vertex_ids[probe_indices], vertex_ids[len(probes) + node_indices]
            )
        is_non_root = roots != np.arange(len(vertices))
        yield pa.record_batch(
            {"src": vertices[roots[is_non_root]], "dst": vertices[is_non_root]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``(left, right)`` pair and return every element's root, the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
