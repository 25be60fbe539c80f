"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part of the rate, based on a seeded
hash of its ID.

When a few long documents dominate a source, a single sample can miss the target by 50%. Each source
therefore tries several seeds and uses the one that comes closest (rejective sampling; Fuller, 2009).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.documents import hash_fraction, text_or_empty, word_count
from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.ordering import expand_range, numbered, add_running_total
from lexigraph.plans.skew import size_aware_join

MAX_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)
SEEDS = range(64)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, source, size)`` with each row's word count. A null text has size 0."""
    return fresh_table(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Aggregate ``document_sizes`` into ``(source, source_size)``. Null is a separate source."""
    return fresh_table(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def with_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Add ``weight``, assigned round-robin from ``cycle`` in source code point order, nulls last."""
    ranked = numbered(sources, [F.asc_nulls_last("source")], "place")
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    weighted_sources: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Compute ``target`` word counts and a sampling ``rate`` from ``(source, source_size, weight)``.

    The budget, ``share`` of the total word count, is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources by
    weight. A source with no words or no positive weight gets a target of zero.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = fresh_table(
        weighted_sources.select(
            "source", size, F.greatest(weight, F.lit(0.0)).alias("weight")
        )
    )
    budget = share * (sources.agg(F.sum(size)).first()[0] or 0)
    max_rate = F.lit(float(max_repeats))
    target = F.least(
        size * max_rate, weight * _words_per_weight(sources, budget, max_repeats)
    )
    rate = F.when(size > 0, F.least(target / size, max_rate)).otherwise(0.0)
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def with_best_seeds(
    rates: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """Add the ``seed`` whose sample of ``doc_sizes`` is closest to each source's target.

    Ties go to the smaller seed. With a single seed, documents are sampled fully independently.
    """
    if not seeds:
        raise ValueError("at least one seed is needed")
    rates = rates.select(_source_join_key(), "*")
    joined = size_aware_join(
        doc_sizes.select(_source_join_key(), "doc_id", "size"), rates, ["key"]
    )
    abs_error = F.abs(F.sum(F.col("size") * _num_copies()) - F.col("target")).alias(
        "miss"
    )
    return fresh_table(
        joined.withColumn("seed", F.explode(F.lit(list(seeds))))
        .groupBy("source", "source_size", "target", "rate", "seed")
        .agg(abs_error)
        .groupBy("source", "source_size", "target", "rate")
        .agg(F.min(F.struct("miss", "seed"))["seed"].alias("seed"))
    )


def build_cyclic_recipe(doc_sizes: DataFrame) -> DataFrame:
    """Compute rates and seeds from ``document_sizes`` for source weights 1, 2, 3, 1, ..."""
    return with_best_seeds(
        compute_sampling_rates(with_cyclic_weights(source_sizes(doc_sizes))), doc_sizes
    )


def mix_documents(docs: DataFrame, recipe: DataFrame) -> DataFrame:
    """Resample ``docs`` using each source's ``rate`` and ``seed``, leaving row contents unchanged.

    Duplicate rows are not removed. Within a source, rows with the same ID, including null, share
    one sampling decision. Texts with no words are also sampled at their source's rate. Sources
    missing from ``recipe`` are dropped. Texts may have any length, other columns may have any
    names, and empty input produces an empty result.
    """
    keyed_docs = docs.select(_source_join_key(), "doc_id", F.struct("*").alias("row"))
    return (
        size_aware_join(
            keyed_docs, recipe.select(_source_join_key(), "rate", "seed"), ["key"]
        )
        .select("row", F.explode(F.array_repeat(F.lit(0), _num_copies().cast("int"))))
        .select("row.*")
    )


def build_mix_report(doc_sizes: DataFrame, recipe: DataFrame) -> DataFrame:
    """Report what ``mix_documents`` emits for each row of ``document_sizes``.

    Returns ``(doc_id, size, source_size, target, taken, copies, source)``, where ``taken`` is the
    word count across all copies. Duplicate rows and rows with a null ID are each reported, so a
    source's rows sum to its share of the mix.
    """
    original = doc_sizes.withColumn("mixed", F.lit(False))
    mixed = mix_documents(doc_sizes, recipe)
    n_rows = F.count_if(~F.col("mixed"))
    copy_counts = (
        original.union(mixed.withColumn("mixed", F.lit(True)))
        .groupBy("doc_id", _source_join_key(), "size")
        .agg(
            (F.count_if("mixed") / n_rows).cast("long").alias("copies"),
            n_rows.alias("n_rows"),
        )
    )
    expanded = expand_range(
        fresh_table(copy_counts), F.lit(1), F.col("n_rows"), "repeat"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return size_aware_join(
        expanded, recipe.select(_source_join_key(), "*"), ["key"]
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _source_join_key() -> Column:
    """Build a null-safe join key by encoding ``source`` as a JSON array."""
    return F.to_json(F.array("source")).alias("key")


def _num_copies() -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        hash_fraction("seed", "doc_id") < F.col("rate") - base_copies
    ).cast("long")


def _words_per_weight(sources: DataFrame, budget: float, max_repeats: float) -> float:
    """Return the words allocated per unit of weight after accounting for capped sources.

    Sources reach their cap in order of size per weight. Assuming that the first n are capped
    underestimates the result for every n except the correct one, so take the maximum over all n.
    """
    eligible_sources = sources.filter(F.col("weight") > 0).withColumn(
        "limit", F.col("source_size") * float(max_repeats)
    )
    total_weight = eligible_sources.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return 0.0
    sort_keys = [F.col("source_size") / F.col("weight"), "source"]
    totals = add_running_total(eligible_sources, sort_keys, F.col("limit"), "limits")
    totals = add_running_total(totals, sort_keys, F.col("weight"), "weights")
    remaining_words = budget - (F.col("limits") - F.col("limit"))
    remaining_weight = total_weight - F.col("weights") + F.col("weight")
    return totals.agg(F.max(remaining_words / remaining_weight)).first()[0]
