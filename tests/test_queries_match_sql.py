"""Compare every query that can be expressed in SQL against its DuckDB reference."""

import pytest

from lexigraph.queries import (
    links,
    links_sql,
    pages,
    pages_sql,
    ranks,
    ranks_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.duck import assert_matches_sql

SQL_BY_QUERY = {
    words.common_words: words_sql.COMMON_WORDS,
    words.common_counts: words_sql.COMMON_COUNTS,
    words.sort_count_file: words_sql.SORTED_COUNTS,
    words.count_file_rejects: words_sql.REJECTED_COUNTS,
    words.common_counts_merge: words_sql.MERGED_COUNTS,
    words.common_words_top_k: words_sql.TOP_COMMON_WORDS,
    words.word_counts: words_sql.WORD_COUNTS,
    words.tagged_tokens: words_sql.TAGGED_TOKENS,
    words.side_counts: words_sql.JOINT_VOCABULARY,
    words.common_words_folded: words_sql.NORMALIZED_COMMON_WORDS,
    words.near_shared_words: words_sql.NEAR_SHARED_WORDS,
    words.word_stems: words_sql.WORD_STEMS,
    words.common_stems: words_sql.COMMON_STEMS,
    words.common_word_pairs: words_sql.COMMON_WORD_PAIRS,
    words.common_words_by_site: words_sql.COMMON_WORDS_BY_SITE,
    words.common_words_growth: words_sql.OVERLAP_GROWTH,
    words.corpus_similarity: words_sql.SIMILARITY,
    words.distinctive_words: words_sql.DISTINCTIVE_WORDS,
    words.word_frequency_fit: words_sql.POWER_LAW_FIT,
    words.stopword_effect: words_sql.STOPWORD_EFFECT,
    words.stopword_candidates: words_sql.STOPWORD_CANDIDATES,
    words.common_words_all_sources: words_sql.WORDS_IN_ALL_SOURCES,
    words.source_overlap_matrix: words_sql.SOURCE_OVERLAP,
    ranks.pagerank: ranks_sql.PAGERANK,
    ranks.seed_rank_state: ranks_sql.SEED_STATE,
    ranks.pagerank_round: ranks_sql.NEXT_STATE,
    ranks.sort_rank_state: ranks_sql.SORTED_STATE,
    ranks.pagerank_resume: ranks_sql.FINAL_STATE,
    ranks.rank_state_rejects: ranks_sql.REJECTED_STATE,
    ranks.link_credits: ranks_sql.LINK_CONTRIBUTIONS,
    ranks.incoming_credit: ranks_sql.INCOMING_CONTRIBUTIONS,
    ranks.pagerank_top_k: ranks_sql.TOP_PAGES,
    ranks.top_pages_per_site: ranks_sql.TOP_PAGES_PER_SITE,
    ranks.pagerank_damping_sweep: ranks_sql.DAMPING_SWEEP,
    ranks.pagerank_trace: ranks_sql.RANK_TRACE,
    ranks.pagerank_normalized: ranks_sql.NORMALIZED_RANKS,
    ranks.pagerank_warm_start: ranks_sql.WARM_STARTED_RANKS,
    ranks.pagerank_from_pairs: ranks_sql.SIGHTING_RANKS,
    ranks.pagerank_sites: ranks_sql.SITE_RANKS,
    ranks.pagerank_by_topic: ranks_sql.TOPIC_RANKS,
    ranks.pagerank_trusted_share: ranks_sql.TRUSTED_SHARE,
    ranks.rank_contributors: ranks_sql.TOP_CONTRIBUTORS,
    ranks.site_rank_totals: ranks_sql.SITE_TOTALS,
    ranks.section_rank_totals: ranks_sql.SECTION_TOTALS,
    ranks.heavy_rank_sections: ranks_sql.HEAVY_SECTIONS,
    ranks.rank_movers: ranks_sql.RANK_MOVERS,
    links.link_edges: links_sql.EDGES,
    links.kept_link_lists: links_sql.ADJACENCY_LISTS,
    links.adjacency_audit: links_sql.ADJACENCY_AUDIT,
    links.page_degrees: links_sql.DEGREES,
    links.inlink_lists: links_sql.INLINK_BLOCKS,
    links.adjacency_from_pairs: links_sql.ADJACENCY_FROM_SIGHTINGS,
    links.adjacency_upsert: links_sql.RECRAWLED_GRAPH,
    links.crawl_common_links: links_sql.LINK_CHANGES,
    links.broken_link_targets: links_sql.BROKEN_TARGETS,
    links.link_history: links_sql.LINK_PERIODS,
    links.link_triangles: links_sql.TRIANGLES,
    links.link_period_sightings: links_sql.SIGHTINGS_PER_PERIOD,
    links.stray_sightings: links_sql.UNMATCHED_SIGHTINGS,
    links.link_bursts: links_sql.LINK_BURSTS,
    links.hubs_and_authorities: links_sql.HUBS_AND_AUTHORITIES,
    pages.common_words_rank_weighted: pages_sql.RANK_WEIGHTED_WORDS,
    pages.lines_as_of_fetch: pages_sql.DATED_LINES,
    pages.word_index: pages_sql.WORD_POSTINGS,
    pages.ranked_search: pages_sql.SEARCH_RESULTS,
    pages.linked_pages_common_words: pages_sql.LINK_WORD_OVERLAP,
    pages.word_graph_rank: pages_sql.WORD_RANKS,
    streams.stream_common_words: words_sql.COMMON_COUNTS,
    streams.stream_daily_common_words: streams_sql.DAILY_COMMON_WORDS,
    streams.stream_first_shared: streams_sql.FIRST_SHARED,
    streams.stream_latest_adjacency: streams_sql.LATEST_ADJACENCY,
    streams.stream_hourly_inlinks: streams_sql.HOURLY_INLINKS,
    streams.stream_new_inlinks: streams_sql.NEW_INLINKS,
    streams.stream_sighting_log: streams_sql.SIGHTING_LOG,
    streams.stream_link_bursts: links_sql.LINK_BURSTS,
    streams.stream_confirmed_sightings: streams_sql.CONFIRMED_SIGHTINGS,
    streams.stream_silent_pages: streams_sql.FETCH_GAPS,
    streams.stream_pagerank_refresh: streams_sql.REFRESHED_RANKS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, tiny_tables, query):
    assert_matches_sql(query(spark, tiny_tables), SQL_BY_QUERY[query], tiny_tables)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_tables, as_if_large, query
):
    assert_matches_sql(
        query(spark, awkward_tables), SQL_BY_QUERY[query], awkward_tables
    )


def test_pagerank_stores_all_iterations_and_assigns_positions_to_last(
    spark, awkward_tables
):
    result = ranks.pagerank_all_stages(spark, awkward_tables)
    assert_matches_sql(result.drop("position"), ranks_sql.STORED_STATES, awkward_tables)
    rows = sorted(result.collect(), key=lambda row: (-row.rank, row.page))
    positions = [row.position for row in rows if row.round_no == 10]
    assert positions == list(range(1, len(rows) // 10 + 1))
    assert all(row.position is None for row in rows if row.round_no < 10)
