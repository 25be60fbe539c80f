"""DuckDB SQL equivalents of ``lexigraph.queries.ranks``, over views named after the tables."""

from lexigraph.queries.sql_parts import (
    CRAWL,
    DECIMAL_PATTERN,
    FIELDS,
    GRAPH,
    RANKS,
    SIGHTINGS,
    STATE,
    TRUSTED,
    WEIGHTED_RANKS,
    build_graph_ctes,
    joined,
    round_to_nine_digits,
    build_pagerank_ctes,
)

_CONTRIBUTIONS = f"""{STATE},
credits AS (
    SELECT page AS src, unnest(links) AS dst, rank / len(links) AS credit
    FROM state WHERE len(links) > 0)"""

PAGERANK = f"WITH {RANKS} SELECT rank, page FROM r10"

SEED_STATE = f"""WITH {CRAWL}
SELECT page, 1e0 AS rank, {joined("links")} AS links, count(*) OVER () AS n_nodes FROM crawl"""

LINK_CONTRIBUTIONS = f"WITH {_CONTRIBUTIONS} SELECT src, dst, credit FROM credits"

INCOMING_CONTRIBUTIONS = f"""WITH {_CONTRIBUTIONS}, {build_graph_ctes("state")}
SELECT page, {joined("links")} AS links, coalesce(total, 0) AS total
FROM names LEFT JOIN lists USING (page)
LEFT JOIN (SELECT dst AS page, sum(credit) AS total FROM credits GROUP BY dst) USING (page)"""

NEXT_STATE = f"""WITH {STATE}
SELECT page, 0.15e0 / (SELECT count(*) FROM state) + 0.85e0 * total AS rank, links
FROM ({INCOMING_CONTRIBUTIONS})"""

FINAL_STATE = f"""WITH {RANKS}
SELECT page, rank, {joined("links")} AS links FROM r10 LEFT JOIN lists USING (page)"""

SORTED_STATE = f"""WITH {STATE}
SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, rank, page FROM state"""

REJECTED_STATE = f"""
SELECT line_id, line,
       CASE WHEN coalesce(len(f), 0) = 0 THEN 'blank'
            WHEN len(f) = 1 THEN 'no_rank'
            WHEN regexp_full_match(f[2], '[+-]?(NaN|Infinity)') THEN 'not_finite'
            WHEN NOT regexp_full_match(f[2], {DECIMAL_PATTERN}) THEN 'not_number'
            WHEN isfinite(try_cast(f[2] AS DOUBLE)) IS NOT true THEN 'not_finite' END AS reason
FROM (SELECT *, {FIELDS} AS f FROM rank_state_lines) WHERE reason IS NOT NULL"""

TOP_PAGES = f"""WITH {RANKS}
SELECT row_number() OVER (ORDER BY {round_to_nine_digits("rank")} DESC, page) AS position, rank, page
FROM r10 QUALIFY position <= 20"""

TOP_PAGES_PER_SITE = f"""WITH {RANKS}
SELECT split_part(page, '/', 1) AS site,
       row_number() OVER (PARTITION BY site ORDER BY {round_to_nine_digits("rank")} DESC, page) AS position,
       page, rank
FROM r10 QUALIFY position <= 3"""

DAMPING_SWEEP = f"""WITH {RANKS},
{build_pagerank_ctes("lo", base="0.5e0 / (FROM size)", damping=0.5, first_edges="line_edges")},
{build_pagerank_ctes("hi", base="0.05e0 / (FROM size)", damping=0.95, first_edges="line_edges")}
SELECT 50 AS damping_pct, page, rank FROM lo10
UNION ALL SELECT 85, page, rank FROM r10
UNION ALL SELECT 95, page, rank FROM hi10"""

_RANK_HISTORY = " UNION ALL ".join(
    f"SELECT {k} AS round_no, * FROM r{k}" for k in range(1, 11)
)

RANK_TRACE = f"""WITH {RANKS},
moves AS (
    SELECT *, page NOT IN (SELECT src FROM edges) AS dead_end,
           abs(rank - lag(rank) OVER (PARTITION BY page ORDER BY round_no)) AS moved
    FROM ({_RANK_HISTORY}))
SELECT round_no, sum(rank) AS total_rank, max(rank) AS max_rank,
       sum(if(dead_end, rank, 0)) AS dangling_rank, sum(moved) AS total_change
FROM moves GROUP BY round_no"""

_UNIFORM_INITIAL_RANKS = "SELECT page, 1 / count(*) OVER () AS rank FROM names"
_REDISTRIBUTED_BASE_RANK = """(0.15e0 + 0.85e0 * (
    SELECT coalesce(sum(rank), 0) FROM {previous} p ANTI JOIN edges ON src = p.page
)) / (SELECT count(*) FROM names)"""

NORMALIZED_RANKS = f"""WITH {GRAPH}, {build_pagerank_ctes("r", start=_UNIFORM_INITIAL_RANKS, base=_REDISTRIBUTED_BASE_RANK)}
SELECT page, rank FROM r10"""

_WARM_START_INITIAL_RANKS = (
    "SELECT page, coalesce(rank, 1) AS rank FROM names LEFT JOIN stored USING (page)"
)

WARM_STARTED_RANKS = f"""WITH {GRAPH}, {STATE}, {build_pagerank_ctes("r", start=_WARM_START_INITIAL_RANKS)}
SELECT page, rank FROM r10"""

SIGHTING_RANKS = f"""WITH {SIGHTINGS},
links AS (SELECT src, dst FROM sightings),
names AS MATERIALIZED (SELECT src AS page FROM links UNION SELECT dst FROM links),
{WEIGHTED_RANKS}
SELECT page, rank FROM r10"""

SITE_RANKS = f"""WITH {CRAWL},
links AS (
    SELECT * FROM (
        SELECT split_part(page, '/', 1) AS src, split_part(unnest(max(links)), '/', 1) AS dst
        FROM crawl GROUP BY page)
    WHERE src <> dst),
names AS MATERIALIZED (
    SELECT DISTINCT split_part(unnest(list_prepend(page, links)), '/', 1) AS page FROM crawl),
{WEIGHTED_RANKS}
SELECT page AS site, rank FROM r10"""

_TOPIC_STEPS = ",".join(f"""
t{k} AS MATERIALIZED (
    SELECT topic, page, sum(part) AS rank
    FROM (SELECT topic, page, 0.15e0 * rank AS part FROM t0 UNION ALL
          SELECT topic, dst, 0.85e0 * rank / degree FROM t{k - 1} JOIN edges ON src = page)
    GROUP BY topic, page)""" for k in range(1, 11))

TOPIC_RANKS = f"""WITH {GRAPH},
t0 AS MATERIALIZED (
    SELECT topic, page, 1 / count(*) OVER (PARTITION BY topic) AS rank
    FROM (SELECT DISTINCT topic, page FROM page_reviews SEMI JOIN names USING (page)
          WHERE topic IS NOT NULL)),
{_TOPIC_STEPS}
SELECT topic, page, rank FROM t10"""

_IS_TRUSTED = "if(page IN (FROM trusted), 1e0, 0e0)"
_TRUSTED_STEPS = build_pagerank_ctes(
    "t",
    start=f"SELECT page, {_IS_TRUSTED} AS rank FROM names",
    base=f"{_IS_TRUSTED} * 0.15e0 / (FROM size)",
    first_edges="line_edges",
)

TRUSTED_SHARE = f"""WITH {RANKS}, {TRUSTED}, {_TRUSTED_STEPS}
SELECT page, r10.rank, t10.rank AS trusted_rank, t10.rank / r10.rank AS trusted_share
FROM r10 JOIN t10 USING (page)"""

TOP_CONTRIBUTORS = f"""WITH {_CONTRIBUTIONS}
SELECT page,
       row_number() OVER (PARTITION BY page ORDER BY {round_to_nine_digits("credit")} DESC, src) AS position,
       src, credit, sum(credit) OVER (PARTITION BY page) AS total
FROM (SELECT dst AS page, src, sum(credit) AS credit FROM credits GROUP BY ALL)
QUALIFY position <= 3"""

SITE_TOTALS = f"""WITH {STATE}
SELECT split_part(page, '/', 1) AS site, count(*) AS n_pages, sum(rank) AS total_rank,
       sum(rank) / nullif((SELECT sum(rank) FROM stored), 0) AS share,
       first(page ORDER BY rank DESC, page) AS top_page
FROM stored GROUP BY site"""

RANK_MOVERS = f"""WITH {RANKS}, {STATE}
SELECT page, rank() OVER (ORDER BY {round_to_nine_digits("stored.rank")} DESC) AS old_position,
       rank() OVER (ORDER BY {round_to_nine_digits("r10.rank")} DESC) AS new_position,
       old_position - new_position AS gain
FROM stored JOIN r10 USING (page)"""

_ALL_ITERATION_STATES = " UNION ALL ".join(
    f"SELECT {k} AS round_no, * FROM r{k}" for k in range(1, 11)
)

# Positions are omitted because they are sensitive to floating-point rounding in the stored ranks.
STORED_STATES = f"""WITH {RANKS}
SELECT round_no, page, rank, coalesce(len(links), 0) AS n_links
FROM ({_ALL_ITERATION_STATES}) LEFT JOIN lists USING (page)"""

_SECTIONS = f"""{STATE},
within AS (
    SELECT page, rank, depth, array_to_string(parts[:depth], '/') AS section
    FROM (SELECT *, unnest(generate_series(1, len(parts)))::INTEGER AS depth
          FROM (SELECT *, string_split(page, '/') AS parts FROM stored WHERE rank > 0))),
sections AS (SELECT section, depth, count(*) AS n_pages, sum(rank) AS rank FROM within GROUP BY ALL)
"""

SECTION_TOTALS = f"WITH {_SECTIONS} FROM sections"

# Recurse bottom-up, excluding the pages of each heavy section from its ancestors' own_rank.
HEAVY_SECTIONS = f"""WITH RECURSIVE {_SECTIONS},
bar AS (SELECT sum(rank) * 0.005e0 * (1 - 1e-9) AS least_rank FROM stored WHERE rank > 0),
climb AS (
    SELECT page, rank, (SELECT max(depth) + 1 FROM within) AS depth,
           NULL::VARCHAR AS section, 0e0 AS own_rank
    FROM stored WHERE rank > 0
    UNION ALL
    SELECT c.page, c.rank, c.depth - 1, w.section,
           coalesce(sum(w.rank) OVER (PARTITION BY w.section), 0)
    FROM climb c LEFT JOIN within w ON w.page = c.page AND w.depth = c.depth - 1
    WHERE c.depth > 1 AND c.own_rank < (FROM bar))
SELECT DISTINCT sections.*, own_rank FROM sections JOIN climb USING (section)
WHERE own_rank >= (FROM bar)"""
