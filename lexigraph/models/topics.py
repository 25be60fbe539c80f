"""Compare two corpora by topic with a mixture of unigrams fitted by expectation maximisation (EM).

Each page is assumed to have a single topic (Nigam et al., 2000), which suits short pages. Every
occurrence of every normalized word is counted. Pages are scored with leave-one-out counts, so
neither rare words nor page length can lock a page into its initial topic.

All words of a page stay in one block throughout, and the model is partitioned across blocks by
word. In each iteration, a block sends its partial counts and receives the totals for its own words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.graph import assign_name_ids
from lexigraph.operators.words.common import side_counts
from lexigraph.operators.words.tokens import (
    normalize_words,
    remove_normalized_stopwords,
    remove_stopwords,
    tag_union,
    tokenize,
)
from lexigraph.plans.blocks import (
    BLOCK_LINKS,
    Arrays,
    Block,
    BlockGraph,
    MessageBatch,
    held_blocks,
)
from lexigraph.plans.lineage import checkpoint, fresh_table, release_tables
from lexigraph.plans.ordering import get_top_per_group

# Smoothing pseudo-count for each word, distributed across topics in proportion to their size.
PRIOR_OCCURRENCES = 32

# Training stops once two consecutive iterations fail to improve the best score by this much. The
# score is the mean, over pages, of the per-word log-likelihood gain from each page's best topic.
TOLERANCE = 0.002

# Topic shares are rounded to multiples of this unit. Most are near 0 or 1, so they compress well.
_SHARE_UNIT = 2.0**-40

# Pages are scored in batches of about this many words so that the arrays fit in the CPU cache.
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class TopicModel:
    """``pages`` holds ``(side, page, topic)`` and ``words`` holds ``(topic, word, salience)``.

    Topics are numbered from 1 in descending order of page count. Every page with at least one
    non-stopword has a row; it defaults to topic 1 if its words are uninformative. A word's salience
    is its contribution to the topic's divergence from the overall word distribution.
    """

    pages: DataFrame
    words: DataFrame


def fit_topics(
    left: DataFrame,
    right: DataFrame,
    stopwords: DataFrame | None = None,
    n_topics: int = 8,
    tolerance: float = TOLERANCE,
) -> TopicModel:
    """Fit a single topic model to the pages of both corpora."""
    if n_topics < 2 or tolerance <= 0:
        raise ValueError("at least two topics and a positive tolerance are needed")

    def normalize_and_filter(words: DataFrame) -> DataFrame:
        return remove_normalized_stopwords(normalize_words(words), stopwords)

    lines = tag_union(left, right).dropna(subset="page").select("side", "page", "text")
    tokens = fresh_table(remove_stopwords(tokenize(lines), stopwords))
    bag_id = F.xxhash64("side", "page").alias("bag")
    pages = checkpoint(tokens.groupBy("side", "page").count())
    n_tokens, max_page_tokens = (
        n or 0 for n in pages.agg(F.sum("count"), F.max("count")).first()
    )
    vocabulary, word_ids = assign_name_ids(
        normalize_and_filter(tokens.select("word").distinct()).distinct()
    )
    term_counts = normalize_and_filter(tokens.select(bag_id, "word")).select(
        "bag", word_ids.of("word").alias("id"), F.lit(1)
    )
    # Blocks aggregate their own tokens, so pre-aggregate only if one page would overflow a block.
    if max_page_tokens > BLOCK_LINKS:
        term_counts = term_counts.groupBy("bag", "id").count()
    trainer = _MixtureTrainer(n_topics)
    with held_blocks(term_counts, n_tokens) as blocks:
        release_tables(tokens)
        trainer.fit(blocks, tolerance)
    return TopicModel(
        trainer.topics_of(pages.withColumn("bag", bag_id)),
        trainer.saliences(vocabulary),
    )


def compare_by_topics(model: TopicModel, n_words: int = 10) -> DataFrame:
    """Return each non-empty topic with its ``top_words`` and its page count and share per corpus.

    ``shared`` is the smaller of the two shares. Its sum over all topics ranges from 0, for corpora
    with no topic in common, to 1 for corpora with the same topic distribution.
    """
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word"))).word
    labels = (
        get_top_per_group(model.words, "topic", [F.desc("salience"), "word"], n_words)
        .groupBy("topic")
        .agg(F.array_join(sorted_words, " ").alias("top_words"))
    )
    counts = checkpoint(side_counts(model.pages, ["topic"]))
    count_cols = ("n_left", "n_right")
    totals = counts.groupBy().sum(*count_cols).first()
    shares = [
        F.col(name) / (total or 1)
        for name, total in zip(count_cols, totals, strict=True)
    ]
    return counts.join(labels, "topic", "left").select(
        "topic",
        F.coalesce("top_words", F.lit("")).alias("top_words"),
        F.col("n_left").alias("pages_left"),
        F.col("n_right").alias("pages_right"),
        shares[0].alias("share_left"),
        shares[1].alias("share_right"),
        F.least(*shares).alias("shared"),
    )


class _MixtureTrainer:
    """EM trainer that produces two DataFrames, each with one column per topic.

    ``bags`` holds each page's topic shares (responsibilities). ``words`` holds each word's ``id``,
    its ``total`` count and its expected count in each topic.
    """

    def __init__(self, n_topics: int) -> None:
        self.shares = [f"share_{topic}" for topic in range(n_topics)]
        self.counts = [f"count_{topic}" for topic in range(n_topics)]
        self.bags = self.words = None
        self.topic_pages, self.topic_words = [], []

    def fit(self, cells: BlockGraph, tolerance: float) -> None:
        """Fit the model to ``(bag, word, n)``, initializing each page's topic from its hash."""
        n_topics, scores = len(self.shares), []
        partial_counts = checkpoint(cells.step(None, partial(_init_topics, n_topics)))
        self._adopt(partial_counts)
        while len(scores) < 4 or max(scores[-2:]) >= max(scores[1:-2]) + tolerance:
            partial_counts = checkpoint(self._next_bags(cells, partial_counts))
            scores.append(self._adopt(partial_counts))
        bags_schema = ", ".join(
            ["bag long", *(f"{name} double" for name in self.shares)]
        )
        words_schema = ", ".join(
            ["id long", *(f"{name} double" for name in ["total", *self.counts])]
        )
        self.bags = checkpoint(
            cells.rows(partial_counts, _get_topic_shares, bags_schema)
        )
        self.words = checkpoint(
            cells.rows(
                partial_counts, partial(_aggregate_word_counts, n_topics), words_schema
            )
        )

    def topics_of(self, pages: DataFrame) -> DataFrame:
        """Return ``(side, page, topic)`` with the most likely topic of each ``(side, page, bag)``."""
        shares = F.array(*self._largest_first(self.shares))
        best_topic = F.coalesce(F.array_position(shares, F.array_max(shares)), F.lit(1))
        return pages.join(self.bags, "bag", "left").select(
            "side", "page", best_topic.cast("int").alias("topic")
        )

    def saliences(self, vocabulary: DataFrame) -> DataFrame:
        """Return ``(topic, word, salience)`` for a ``(word, id)`` vocabulary."""
        total_words = sum(self.topic_words) + len(self.counts)
        saliences = [
            F.col(count)
            / (size + 1)
            * _compute_log_lift(F.col(count), F.col("total"), (size + 1) / total_words)
            for count, size in zip(self.counts, self.topic_words, strict=True)
        ]
        exploded = F.posexplode(F.array(*self._largest_first(saliences))).alias(
            "place", "salience"
        )
        return (
            self.words.join(vocabulary, "id")
            .select("word", exploded)
            .select((F.col("place") + 1).alias("topic"), "word", "salience")
        )

    def _adopt(self, counted: DataFrame) -> float:
        """Update the topic sizes from checkpointed messages and return the mean page score."""
        n_topics = len(self.shares)
        total_score, n_pages, *sizes = BlockGraph.totals(counted, 2 + 2 * n_topics)
        self.topic_pages, self.topic_words = sizes[:n_topics], sizes[n_topics:]
        return total_score / max(n_pages, 1)

    def _next_bags(self, cells: BlockGraph, counted: DataFrame) -> DataFrame:
        """Run one EM iteration: sum the word counts across blocks, then rescore the pages."""
        global_counts = cells.step(
            counted, partial(_reply_with_counts, len(self.shares))
        )
        return cells.step(
            global_counts, partial(_update_topic_shares, self.topic_words)
        )

    def _largest_first(self, topic_values: list) -> list:
        order = sorted(
            range(len(topic_values)),
            key=lambda topic: -round(self.topic_pages[topic], 6),
        )
        return [topic_values[topic] for topic in order]


def _init_topics(n_topics: int, block: Block, _: MessageBatch) -> MessageBatch:
    return _send_word_counts(
        block, (block.ids % n_topics == np.arange(n_topics)[:, None]) * 1.0, 0.0
    )


def _send_word_counts(block: Block, shares: np.ndarray, score: float) -> MessageBatch:
    """Weight the block's word counts by topic share and send them to each word's home block."""
    term_freqs = block.weights.astype(float)
    targets = block.targets.astype(np.intp)
    counts = np.stack(
        [
            np.bincount(targets, block.on_links(topic_shares) * term_freqs)
            for topic_shares in shares
        ]
    )
    sizes = [
        *shares.sum(axis=1),
        *(shares * block.sum_by_sender(term_freqs)).sum(axis=1),
    ]
    return MessageBatch(
        block.to_homes(counts), [shares], [score, len(block.ids), *sizes]
    )


def _reply_with_counts(
    n_topics: int, block: Block, counted: MessageBatch
) -> MessageBatch:
    return MessageBatch(
        block.to_linkers(block.added_up(counted, n_topics)), counted.kept
    )


def _update_topic_shares(
    topic_words: list[float], block: Block, known: MessageBatch
) -> MessageBatch:
    """Recompute each page's topic shares from the leave-one-out likelihood of its words."""
    (shares,), term_freqs = known.kept, block.weights.astype(float)
    counts = known.gathered().reshape(len(shares), -1)
    page_lengths = block.sum_by_sender(term_freqs)
    n_other_words = sum(topic_words) + len(shares) - page_lengths
    topic_fractions = (
        np.array(topic_words)[:, None] + 1 - shares * page_lengths
    ) / n_other_words
    totals = np.rint(counts.sum(axis=0))
    counts_by_word = np.ascontiguousarray(counts.T)
    log_scores = np.empty_like(shares)
    for page_slice, link_slice in _iter_page_batches(block):
        words = block.targets[link_slice]
        n_words = block.n_links[page_slice]
        batch_freqs = term_freqs[link_slice]
        own_counts = shares[:, page_slice].repeat(n_words, axis=1)
        own_counts *= batch_freqs
        lifts = np.subtract(
            counts_by_word.take(words, axis=0).T, own_counts, out=own_counts
        )
        np.maximum(lifts, 0.0, out=lifts)
        lifts /= topic_fractions[:, page_slice].repeat(n_words, axis=1)
        lifts += PRIOR_OCCURRENCES
        lifts /= totals.take(words) - batch_freqs + PRIOR_OCCURRENCES
        np.log(lifts, out=lifts)
        lifts *= batch_freqs
        log_scores[:, page_slice] = np.add.reduceat(
            lifts, block.starts[page_slice] - link_slice.start, axis=1
        )
    best_scores = log_scores.max(axis=0)
    odds = np.exp(log_scores - best_scores)
    shares = np.rint(odds / odds.sum(axis=0) / _SHARE_UNIT) * _SHARE_UNIT
    return _send_word_counts(block, shares, (best_scores / page_lengths).sum())


def _iter_page_batches(block: Block) -> Iterator[tuple[slice, slice]]:
    """Yield the page slice and link slice of each batch. Pages are never split across batches."""
    batch_starts = np.flatnonzero(np.diff(block.starts // _WORDS_PER_BATCH, prepend=-1))
    link_offsets = np.append(block.starts, len(block.targets))
    for start, end in pairwise([*batch_starts, len(block.ids)]):
        yield slice(start, end), slice(link_offsets[start], link_offsets[end])


def _get_topic_shares(block: Block, counted: MessageBatch) -> Arrays:
    return block.ids, *counted.kept[0]


def _aggregate_word_counts(
    n_topics: int, block: Block, counted: MessageBatch
) -> Arrays:
    counts = block.added_up(counted, n_topics)
    return block.linked, np.rint(counts.sum(axis=0)), *counts


def _compute_log_lift(
    topic_count: Column, total_count: Column, topic_fraction: Column | float
) -> Column:
    """Return a word's smoothed log lift in a topic that covers ``topic_fraction`` of all tokens."""
    expected = F.greatest(topic_count, F.lit(0.0)) / topic_fraction
    return F.log((expected + PRIOR_OCCURRENCES) / (total_count + PRIOR_OCCURRENCES))
