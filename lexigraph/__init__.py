"""Common-word analysis for text corpora and PageRank for link graphs, on Apache Spark.

This module exports the two core analyses, their individual steps, readers and writers for their
text formats, and temporal joins and windows. ``lexigraph.jobs`` runs them as file-based jobs, and
``lexigraph.operators``, ``lexigraph.models`` and ``lexigraph.streaming`` build on them.
"""

from lexigraph.operators.links.adjacency import edges, node_count, one_list_per_page
from lexigraph.operators.links.pagerank import (
    attach_links,
    credit_sums,
    credits,
    damped_rank,
    init_ranks,
    page_ranks,
    pagerank,
    pagerank_step,
    rank_pages,
)
from lexigraph.operators.temporal.as_of import as_of_join
from lexigraph.operators.temporal.ranges import count_between, range_join
from lexigraph.operators.temporal.sessions import sessions
from lexigraph.operators.words.common import (
    common_counts,
    common_words,
    in_both,
    rank_words,
    shared_words,
    side_counts,
    vocabulary,
)
from lexigraph.operators.words.tokens import remove_stopwords, tag_union, tokenize
from lexigraph.sources.lines import read_lines
from lexigraph.sources.link_files import (
    read_adjacency,
    read_rank_state,
    write_adjacency,
    write_rank_state,
)
from lexigraph.sources.ranked_files import write_ranked
from lexigraph.sources.word_files import read_counts, read_stopwords, write_counts

__all__ = [
    "as_of_join",
    "attach_links",
    "common_counts",
    "common_words",
    "count_between",
    "credit_sums",
    "credits",
    "damped_rank",
    "edges",
    "in_both",
    "init_ranks",
    "node_count",
    "one_list_per_page",
    "page_ranks",
    "pagerank",
    "pagerank_step",
    "range_join",
    "rank_pages",
    "rank_words",
    "read_adjacency",
    "read_counts",
    "read_lines",
    "read_rank_state",
    "read_stopwords",
    "remove_stopwords",
    "sessions",
    "shared_words",
    "side_counts",
    "tag_union",
    "tokenize",
    "vocabulary",
    "write_adjacency",
    "write_counts",
    "write_rank_state",
    "write_ranked",
]
