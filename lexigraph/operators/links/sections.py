"""Rank rollups by page path prefix, and detection of the site sections that hold the most rank.

A page ``site/a/b`` belongs to the sections ``site``, ``site/a`` and ``site/a/b``, at depths 1 to 3.
Paths may be of any depth. Only positive ranks are included.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.lineage import fresh_table

HEAVY_SHARE = 0.005

# Prevents floating-point error in the sums from excluding a section exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def compute_section_totals(ranks: DataFrame) -> DataFrame:
    """Roll up ``(page, rank)`` rows into ``(section, depth, n_pages, rank)`` for every section.

    Pages are aggregated map-side, so even a large site shuffles one row per section and task.
    """
    return (
        _explode_sections(ranks.dropna(subset="page").filter(F.col("rank") > 0), "page")
        .groupBy("section", "depth")
        .agg(F.count("*").alias("n_pages"), F.sum("rank").alias("rank"))
    )


def find_heavy_sections(ranks: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Return the hierarchical heavy hitters as ``(section, depth, n_pages, rank, own_rank)``.

    A section's ``own_rank`` is the rank of its pages that are not in any heavy descendant. The
    section is heavy if its ``own_rank`` is at least ``share`` of the total rank (Cormode et al.,
    2003). So at most ``1 / share`` sections are returned, and no rank counts towards two of them.

    Each iteration finalises the deepest remaining candidates, so the number of iterations depends
    on how deeply heavy sections are nested rather than on path depth.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    own_rank = F.col("own_rank")
    is_self = F.col("section") == F.col("inner")
    total_rank = (
        ranks.dropna(subset="page").filter("rank > 0").agg(F.sum("rank")).first()[0]
        or 0.0
    )
    is_heavy = own_rank >= total_rank * share * (1 - _ROUNDING_TOLERANCE)
    candidates = compute_section_totals(ranks).withColumn("own_rank", F.col("rank"))
    heavy_sections = []
    while True:
        flagged = fresh_table(
            _explode_sections(
                candidates.filter(is_heavy).withColumnRenamed("section", "inner"),
                "inner",
            )
            .groupBy("section", "depth")
            .agg(
                *(
                    F.max(F.when(is_self, F.col(c))).alias(c)
                    for c in candidates.columns[2:]
                ),
                F.every(is_self).alias("is_deepest"),
            )
            .dropna(subset="own_rank")
        )
        deepest = flagged.filter("is_deepest").drop("is_deepest")
        ancestors = flagged.filter("NOT is_deepest").drop("is_deepest")
        heavy_sections.append(deepest)
        if ancestors.isEmpty():
            return reduce(DataFrame.union, heavy_sections)
        descendant_totals = (
            _explode_sections(deepest.withColumnRenamed("section", "inner"), "inner")
            .groupBy("section")
            .agg(F.sum(own_rank).alias("explained"))
        )
        candidates = ancestors.join(descendant_totals, "section").select(
            *ancestors.columns[:-1], (own_rank - F.col("explained")).alias("own_rank")
        )


def _explode_sections(df: DataFrame, path: str) -> DataFrame:
    """Explode each row by the prefixes of its ``path`` column, adding ``section`` and ``depth``."""
    depths = F.sequence(F.lit(1), F.size(F.split(path, "/")))
    section = F.call_function(
        "substring_index", F.col(path), F.lit("/"), F.col("depth")
    )
    return df.withColumn("depth", F.explode(depths)).withColumn("section", section)
