"""Approximate neighbourhood metrics whose exact computation is quadratic in the page count."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.flow import (
    DAMPING,
    validate_iterations,
    get_restart_probability,
)
from lexigraph.operators.links.graph import build_graph_from_adjacency
from lexigraph.operators.links.passes import (
    STEPS_PER_CHECKPOINT,
    held_links,
    iterate,
    add_self_loops,
)
from lexigraph.plans.layout import fixed_layout
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import join_prepartitioned, size_aware_join, salted_join

# 2**9 HyperLogLog registers give a standard error below 5% using half a kilobyte per page.
SUPPORTER_SKETCH_BITS = 9

# Approximate size of a sketch sent along an edge, measured in plain rows.
_SKETCH_WEIGHT = 16

# Sampling resolution: the number of samples that ``min_score`` of probability mass is split into.
_WALKERS_PER_MIN_SCORE = 5

# Maximum number of out-links stored in one row. Longer lists span several rows.
EXITS_PER_ROW = 256


def estimate_supporters(adjacency: DataFrame, radius: int = 3) -> DataFrame:
    """Estimate how many other pages can reach each page within ``radius`` hops.

    Returns ``(page, supporters)``, based on the deduplicated adjacency lists. Each page keeps a
    HyperLogLog sketch of itself and its upstream pages and merges the sketches of its
    in-neighbours, as in HyperANF (Boldi, Rosa and Vigna, 2011). A page without supporters gets
    exactly 0.
    """
    validate_iterations(radius)
    graph = build_graph_from_adjacency(adjacency)
    edges = add_self_loops(graph.edges.select("src", "dst").distinct(), graph.nodes)
    with held_links(edges, graph.sending, _SKETCH_WEIGHT) as links:
        init_sketches = links.step(
            F.hll_sketch_agg("sender", SUPPORTER_SKETCH_BITS).alias("seen")
        )
        state = init_sketches(graph.nodes.select("id", F.col("id").alias("sender")))
        state = iterate(
            links.step(F.hll_union_agg("seen").alias("seen")), state, radius - 1
        )
        n_supporters = F.hll_sketch_estimate("seen") - 1
        counts = checkpoint(state.select("id", n_supporters.alias("supporters")))
    return graph.named(counts).drop("id")


def find_related_pages(
    adjacency: DataFrame,
    origins: DataFrame,
    min_score: float = 0.02,
    damping: float = DAMPING,
) -> DataFrame:
    """Estimate personalised PageRank for each distinct origin.

    Returns ``(origin, page, score)`` for scores of at least ``min_score``. The score estimates the
    probability that a random walk from the origin ends at the page, where the walk continues with
    probability ``damping`` and is dropped at a dangling page. Probability mass is split exactly
    over a page's out-links while the shares are large, and over an unbiased sample of them once the
    shares get small. This bounds the rows per origin regardless of degree.
    """
    if not (0 < min_score < 1 and 0 < damping < 1):
        raise ValueError("min_score and damping must lie strictly between 0 and 1")
    graph = build_graph_from_adjacency(adjacency, with_places=True)
    edges = checkpoint(
        graph.edges.select("src", F.col("place").cast("long"), "dst", "out_degree")
    )
    degrees = edges.filter(F.col("place") == 0).select("src", "out_degree")
    out_links = size_aware_join(
        edges.drop("out_degree"), degrees.toDF("dst", "degree"), ["dst"], "left"
    )
    seeds = checkpoint(
        graph.nodes.join(origins, "page")
        .join(degrees.toDF("id", "degree"), "id", "left")
        .select(F.col("id").alias("origin"), "id", "degree", F.lit(1.0).alias("mass"))
    )
    restart_probability = get_restart_probability(damping)
    # Truncate the walks: all longer ones combined carry at most a quarter of min_score.
    max_steps = math.ceil(math.log(min_score / 4, damping))
    sample_mass = min_score / _WALKERS_PER_MIN_SCORE
    scores = checkpoint(
        _visits(seeds, out_links, graph.sending.n_rows, max_steps, sample_mass, damping)
        .groupBy("origin", "id")
        .agg((restart_probability * F.sum("mass")).alias("score"))
        .filter(F.col("score") >= min_score)
    )
    page_names = graph.nodes.select("id", "page")
    return (
        salted_join(scores, page_names, ["id"])
        .join(page_names.toDF("origin", "origin_name"), "origin")
        .select(F.col("origin_name").alias("origin"), "page", "score")
    )


def _visits(
    seeds: DataFrame,
    out_links: DataFrame,
    n_links: int,
    max_steps: int,
    sample_mass: float,
    damping: float,
) -> DataFrame:
    """Return ``(origin, id, mass)``: the probability of visiting each page, with one row per step.

    ``out_links`` holds ``(src, place, dst, degree)``, where ``degree`` is the out-degree of
    ``dst``. Every step reads these links, so they are stored as arrays. The output of each step is
    partitioned by origin, so the steps can be summed without a shuffle.
    """
    n_origins = seeds.count()
    join_keys = ["id", "row"]
    n_rows = n_links + math.ceil(n_origins / sample_mass)
    sorted_links = F.sort_array(
        F.collect_list(F.struct("place", "dst", "degree"))
    ).alias("exits")
    with fixed_layout(seeds.sparkSession, n_rows) as layout:
        out_links = checkpoint(
            out_links.withColumns(
                {"id": F.col("src"), "row": _get_row_index(F.col("place"))}
            )
            .repartition(layout.partitions, *join_keys)
            .groupBy(*join_keys)
            .agg(sorted_links)
            .selectExpr(*join_keys, "exits.dst AS targets", "exits.degree AS degrees")
        )
        states = [layout.hold(seeds.withColumn("step", F.lit(0)), "origin")]
        for step in range(max_steps):
            if step % STEPS_PER_CHECKPOINT == 0 and states[-1].isEmpty():
                break
            # Each join key occurs at most once per origin in a step.
            joined = join_prepartitioned(
                _explode_out_link_rows(states[-1], sample_mass),
                out_links,
                join_keys,
                at_most=n_origins,
            )
            next_walks = _advance_walks(joined, sample_mass, damping).repartition(
                layout.partitions, "origin"
            )
            grouped = next_walks.groupBy("origin", "id", "degree", "step")
            states.append(checkpoint(grouped.agg(F.sum("mass").alias("mass"))))
    return reduce(DataFrame.unionByName, states).select("origin", "id", "mass")


def _explode_out_link_rows(state: DataFrame, sample_mass: float) -> DataFrame:
    """Explode each walk by every out-link ``row`` it samples, dropping walks at dangling pages."""
    row_indices = F.array_distinct(
        F.transform(
            _get_sample_indices(sample_mass),
            lambda i: _get_row_index(_get_sample_position(i, sample_mass)),
        )
    )
    row_indices = F.when(F.col("degree") > EXITS_PER_ROW, row_indices).otherwise(
        F.array(F.lit(0))
    )
    return state.dropna(subset="degree").withColumn("row", F.explode(row_indices))


def _advance_walks(walks: DataFrame, sample_mass: float, damping: float) -> DataFrame:
    """Advance the walks by one hop. Each input row is a walk joined to a row of its out-links."""
    index_in_row = (F.col("place") % EXITS_PER_ROW).cast("int")
    return (
        walks.withColumn("pick", F.explode(_get_sample_indices(sample_mass)))
        .withColumn("place", _get_sample_position(F.col("pick"), sample_mass))
        .filter(_get_row_index(F.col("place")) == F.col("row"))
        .select(
            "origin",
            F.get("targets", index_in_row).alias("id"),
            F.get("degrees", index_in_row).alias("degree"),
            (F.col("mass") * damping / _count_samples(sample_mass)).alias("mass"),
            (F.col("step") + 1).alias("step"),
        )
    )


def _count_samples(sample_mass: float) -> Column:
    """Return the number of links to sample: one per ``sample_mass``, capped at the out-degree."""
    return F.least("degree", F.ceil(F.col("mass") / sample_mass))


def _get_sample_indices(sample_mass: float) -> Column:
    return F.sequence(F.lit(0), _count_samples(sample_mass) - 1)


def _get_sample_position(sample_index: Column, sample_mass: float) -> Column:
    """Return a sample's position in the link list, by systematic sampling from a hashed offset."""
    offset = F.pmod(F.xxhash64("origin", "id", "step"), "degree")
    return F.call_function(
        "div", sample_index * F.col("degree") + offset, _count_samples(sample_mass)
    )


def _get_row_index(position: Column) -> Column:
    return F.floor(position / EXITS_PER_ROW)
