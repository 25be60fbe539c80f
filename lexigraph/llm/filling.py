"""Pack documents into the context windows of similar seed documents, in materialized rounds.

Each round samples new seeds from the unassigned documents, and a similarity search matches the
remaining documents to seeds. Each seed takes its best-scoring candidates until its window is full,
and the remainder of the document that overflows stays unassigned. Every round is materialized, so
losing an executor only costs part of one round.

Unassigned chunks are kept in a pool that is co-partitioned with the index, as one array per shard.
Only the chunks that a round samples or matches are exploded into rows and shuffled.
"""

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.llm import mail
from lexigraph.llm.block_search import BlockSearch
from lexigraph.llm.documents import hash_fraction
from lexigraph.llm.retrieval import POSITION_BITS, RoutedSearch
from lexigraph.plans.lineage import fresh_table, release_tables
from lexigraph.plans.ordering import add_running_total

# Windows are opened until their free capacity covers _OPEN_WINDOW_FRACTION of the unassigned
# tokens. Each round opens new windows for at least _NEW_WINDOW_FRACTION of those tokens, because
# the windows that are already open may be about other subjects.
_OPEN_WINDOW_FRACTION = 0.8
_NEW_WINDOW_FRACTION = 0.25

_POOL_COLUMNS = ("doc", "doc_tokens", "name", "start", "length")
_PLACEMENT_COLUMNS = (
    "doc",
    "start",
    "length",
    "sequence_id",
    "offset",
    "seed_id",
    "round",
    "score",
)

Search = BlockSearch | RoutedSearch


def fill(
    documents: DataFrame, search: Search, size: int, rounds: int | None
) -> DataFrame:
    """Return ``(doc, start, length, sequence_id, offset, seed_id, round, score)`` for each chunk.

    ``documents`` is a materialized table
    ``(doc, doc_id, copy, subject, doc_tokens, first_sequence)``. A long document first fills
    sequences of its own, numbered from its ``first_sequence``. Iteration stops when a round places
    nothing, or when the unassigned documents fit into one sequence.
    """
    remainder = F.col("doc_tokens") % size
    doc_key = F.struct("copy", "subject", "doc_id")
    remainders = documents.filter(remainder > 0).withColumns(
        {"name": doc_key, "start": F.col("doc_tokens") - remainder, "length": remainder}
    )
    pool = _aggregate_per_shard(
        remainders, search, F.collect_list(F.struct(*_POOL_COLUMNS)).alias("unused")
    )
    pool = mail.store_shards(pool, search.n_shards)
    windows, placements, assigned, prev_pool_tokens = (
        _explode_pool(pool).limit(0),
        [],
        None,
        None,
    )
    for round_index in itertools.islice(itertools.count(), rounds):
        pool_tokens, window_tokens, n_open = _compute_totals(pool, windows)
        if pool_tokens <= size or pool_tokens == prev_pool_tokens:
            break
        fraction = max(
            _OPEN_WINDOW_FRACTION - (n_open * size - window_tokens) / pool_tokens,
            _NEW_WINDOW_FRACTION,
        )
        seed_rate_per_token = min(
            fraction / size, (search.max_seeds - n_open) / pool_tokens
        )
        stale_tables = (assigned, pool)
        prev_pool_tokens = pool_tokens
        candidates = _retrieve_candidates(
            pool, windows, search, seed_rate_per_token, round_index
        )
        assigned = fresh_table(_taken(candidates, size))
        pool = mail.store_shards(_update_pool(pool, assigned, search), search.n_shards)
        release_tables(*stale_tables)
        placements.append(
            fresh_table(
                assigned.filter("is_full").withColumn("sequence_id", F.col("seed"))
            )
        )
        windows = (
            assigned.dropna(subset="seed").filter(~F.col("is_full")).drop("is_full")
        )
    leftovers = windows.unionByName(_explode_pool(pool))
    placements.append(
        _pack_leftovers(leftovers, size, search.n_shards << POSITION_BITS)
    )
    seed_id = F.when(F.col("seed").isNotNull(), F.col("lead.doc_id"))
    placements = (
        df.withColumn("seed_id", seed_id).select(*_PLACEMENT_COLUMNS)
        for df in placements
    )
    return reduce(DataFrame.union, placements).unionByName(
        _split_full_sequences(documents, size), True
    )


def _aggregate_per_shard(
    df: DataFrame, search: Search, *aggregates: Column
) -> DataFrame:
    df = df.withColumn("shard", F.shiftright("doc", POSITION_BITS))
    return (
        mail.copartition_with_shards(df, search.n_shards)
        .groupBy("shard")
        .agg(*aggregates)
    )


def _explode_pool(
    pool: DataFrame, only: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Explode the pool into one row per chunk, with no window assigned."""
    return pool.select(
        F.inline(F.filter("unused", only) if only else "unused")
    ).withColumns(
        {"lead": F.col("name"), "score": F.lit(None).cast("double")}
        | dict.fromkeys(("seed", "round", "offset"), F.lit(None).cast("long"))
    )


def _compute_totals(pool: DataFrame, windows: DataFrame) -> list[int]:
    """Count the unassigned tokens, the tokens in open windows, and the open windows."""
    zero = F.lit(0).cast("long")
    pool_tokens = F.aggregate("unused.length", zero, lambda acc, length: acc + length)
    window_counts = windows.select(
        zero, "length", (F.col("seed") == F.col("doc")).cast("long")
    )
    counts = (
        pool.select(pool_tokens, zero, zero)
        .union(window_counts)
        .toDF("unused", "held", "n_open")
    )
    return [total or 0 for total in counts.groupBy().sum().first()]


def _retrieve_candidates(
    pool: DataFrame,
    windows: DataFrame,
    search: Search,
    seed_rate_per_token: float,
    round_index: int,
) -> DataFrame:
    """Return the open windows, the new seeds, and the chunks that one search matches to them.

    Seed sampling is weighted by length, so every subject gets windows in proportion to its tokens.
    """

    def is_sampled(chunk: Column) -> Column:
        sample_value = hash_fraction(
            chunk["name"]["doc_id"], chunk["name"]["copy"], F.lit(round_index)
        )
        return sample_value < chunk["length"] * seed_rate_per_token

    windows = windows.unionByName(
        _explode_pool(pool, is_sampled).withColumn("seed", F.col("doc"))
    )
    non_seeds = pool.withColumn(
        "unused", F.filter("unused", lambda chunk: ~is_sampled(chunk))
    )
    matches = search.best_seeds(
        windows.select("doc", "name.doc_id", "doc_tokens", "length", "seed"),
        non_seeds.select("shard", "unused.doc", "unused.length"),
    )
    pool = pool.join(
        _aggregate_per_shard(matches, search, F.collect_list("doc").alias("won")),
        "shard",
    )
    matched_chunks = _explode_pool(
        pool, lambda chunk: F.array_contains("won", chunk["doc"])
    )
    matched_chunks = matched_chunks.drop("seed", "score").join(matches, "doc")
    return windows.unionByName(matched_chunks).fillna({"round": round_index})


def _update_pool(pool: DataFrame, assigned: DataFrame, search: Search) -> DataFrame:
    """Remove this round's candidates from the pool and add back their unassigned parts."""
    returned = F.collect_list(
        F.when(F.col("seed").isNull(), F.struct(*_POOL_COLUMNS))
    ).alias("back")
    changes = _aggregate_per_shard(
        assigned, search, F.collect_list("doc").alias("gone"), returned
    )
    remaining = F.filter(
        "unused", lambda chunk: ~F.array_contains("gone", chunk["doc"])
    )
    unused = F.coalesce(F.concat(remaining, "back"), "unused").alias("unused")
    return pool.join(changes, "shard", "left").select("shard", unused)


def _taken(candidates: DataFrame, size: int) -> DataFrame:
    """Assign the parts that fit to their windows; unassign the rest and seeds with no matches."""
    order = [
        F.col("doc") != F.col("seed"),
        "round",
        F.desc("score"),
        "name.doc_id",
        "name.copy",
    ]
    running_frame = (
        Window.partitionBy("seed")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy("seed", "name.doc_id").orderBy(*order))
        > 1
    )
    requested_length = F.col("wanted")
    assigned_length = F.col("taken")
    length = F.col("length")
    capped_length = F.greatest(
        F.least(requested_length, size - F.col("offset")), F.lit(0)
    )
    with_offsets = (
        candidates.repartition("seed")
        .withColumn("wanted", F.when(is_duplicate, 0).otherwise(length))
        .withColumns(
            {
                "offset": F.sum(requested_length).over(running_frame)
                - requested_length,
                "filled": F.sum(requested_length).over(full_frame),
                "lead": F.first("name").over(running_frame),
            }
        )
        .withColumn(
            "taken",
            F.when(F.col("filled") > requested_length, capped_length).otherwise(0),
        )
    )
    parts = stack_rows(
        (F.lit(True), "start", assigned_length),
        (F.lit(False), F.col("start") + assigned_length, length - assigned_length),
    )
    in_window = F.col("inside")
    window_columns = ("seed", "round", "offset", "score")
    columns = ["doc", "doc_tokens", "name", "lead", "filled", *window_columns]
    return (
        with_offsets.select(*columns, parts.alias("inside", "start", "length"))
        .filter(length > 0)
        .withColumns(
            {name: F.when(in_window, F.col(name)) for name in window_columns}
            | {"lead": F.when(in_window, F.col("lead")).otherwise(F.col("name"))}
            | {"is_full": in_window & (F.col("filled") >= size)}
        )
        .drop("inside", "filled")
    )


def _pack_leftovers(chunks: DataFrame, size: int, first_sequence: int) -> DataFrame:
    """Concatenate unfilled windows and unassigned chunks by subject and split them into sequences.

    Every sequence but the last is full. The second copies of all ids sort after the first copies,
    which keeps copies of the same document apart.
    """
    with_end_offsets = add_running_total(
        chunks, ["lead", "offset"], F.col("length"), "end"
    )
    position = F.col("end") - F.col("length")
    sequence_id = first_sequence + F.floor(position / size)
    offset = position % size
    head_length = F.least("length", size - offset)
    parts = stack_rows(
        ("start", head_length, sequence_id, offset),
        (
            F.col("start") + head_length,
            F.col("length") - head_length,
            sequence_id + 1,
            F.lit(0).cast("long"),
        ),
    ).alias("start", "length", "sequence_id", "offset")
    return with_end_offsets.select(
        "doc", "seed", "lead", "round", "score", parts
    ).filter(F.col("length") > 0)


def _split_full_sequences(documents: DataFrame, size: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - size, F.lit(size))
    return (
        documents.filter(F.col("doc_tokens") >= size)
        .select("doc", "first_sequence", F.posexplode(starts).alias("place", "start"))
        .select(
            "doc",
            "start",
            (F.col("first_sequence") + F.col("place")).alias("sequence_id"),
        )
        .withColumns({"length": F.lit(size), "offset": F.lit(0)})
    )
