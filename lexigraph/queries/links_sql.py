"""DuckDB SQL equivalents of ``lexigraph.queries.links``, over views named after the tables."""

from lexigraph.queries.sql_parts import (
    FETCHES,
    GRAPH,
    RECRAWLED,
    SIGHTINGS,
    STATE,
    TIMED_SIGHTINGS,
    build_graph_ctes,
    joined,
    build_pagerank_ctes,
)

EDGES = f"WITH {GRAPH} SELECT src, dst, degree AS out_degree FROM line_edges"

ADJACENCY_LISTS = f"""WITH {GRAPH} SELECT page, {joined("links")} AS links FROM lists"""

ADJACENCY_AUDIT = f"""WITH {GRAPH},
declared AS (
    SELECT count(*) AS n_lines, count(DISTINCT links) AS n_lists, max(len(links)) AS longest
    FROM crawl GROUP BY page)
SELECT (SELECT count(*) FROM adjacency_lines) - (FROM size) AS n_skipped,
       (FROM size) AS n_lines,
       (SELECT count(*) FROM declared) AS n_declared,
       (SELECT count(*) FROM declared WHERE declared.n_lines > 1) AS n_repeated,
       (SELECT count(*) FROM declared WHERE n_lists > 1) AS n_conflicting,
       (SELECT count(*) FROM declared WHERE longest = 0) AS n_dangling,
       (SELECT count(*) FROM names ANTI JOIN crawl USING (page)) AS n_target_only,
       (SELECT count(*) FROM line_edges) AS n_links,
       (SELECT count(*) FROM line_edges WHERE src = dst) AS n_self_links,
       (SELECT coalesce(sum(len(links) - len(list_distinct(links))), 0)::BIGINT FROM crawl)
           AS n_repeated_links"""

DEGREES = f"""WITH {GRAPH}
SELECT page, links IS NOT NULL AS declared, coalesce(len(links), 0) AS out_degree,
       coalesce(n_links, 0) AS in_degree, coalesce(n_senders, 0) AS in_pages
FROM names LEFT JOIN lists USING (page)
LEFT JOIN (SELECT dst AS page, count(*) AS n_links, count(DISTINCT src) AS n_senders
           FROM edges GROUP BY dst) USING (page)"""

INLINK_BLOCKS = f"""WITH {GRAPH}
SELECT page, block, count(*) AS n_sources, string_agg(src, ' ' ORDER BY src) AS sources
FROM (SELECT dst AS page, src,
             (row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000 AS block
      FROM (SELECT DISTINCT src, dst FROM edges))
GROUP BY page, block"""

ADJACENCY_FROM_SIGHTINGS = f"""WITH {SIGHTINGS}
SELECT page, count(dst) AS out_degree, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS links
FROM (SELECT src AS page, dst FROM sightings UNION ALL SELECT dst, NULL FROM sightings)
GROUP BY page"""

RECRAWLED_GRAPH = f"""WITH {RECRAWLED}
SELECT page, {joined("links")} AS links, status FROM recrawled"""

LINK_CHANGES = f"""WITH {GRAPH}, {STATE},
old_lists AS (SELECT page, max(links) AS links FROM state GROUP BY page),
common AS (
    SELECT page, count(*) AS n
    FROM (SELECT page, unnest(links) FROM lists
          INTERSECT ALL SELECT page, unnest(links) FROM old_lists)
    GROUP BY page)
SELECT page, coalesce(n, 0) AS n_common, coalesce(len(lists.links), 0) - n_common AS n_added,
       coalesce(len(old_lists.links), 0) - n_common AS n_removed
FROM lists FULL JOIN old_lists USING (page) LEFT JOIN common USING (page)"""

BROKEN_TARGETS = f"""WITH {RECRAWLED}, {build_graph_ctes("crawl")},
{build_pagerank_ctes("r", first_edges="line_edges")}
SELECT dst AS page, count(DISTINCT src) AS n_sources, count(*) AS n_links,
       coalesce(sum(rank / degree), 0) AS lost_rank
FROM (SELECT page AS src, unnest(links) AS dst, len(links) AS degree FROM recrawled)
LEFT JOIN r10 ON r10.page = src
WHERE dst IN (SELECT page FROM newest WHERE gone) GROUP BY dst"""

_HITS_STEPS = ",".join(f"""
a{k} AS MATERIALIZED (
    SELECT dst AS page, sum(score) / sum(sum(score)) OVER () AS score
    FROM edges JOIN h{k - 1} ON src = h{k - 1}.page GROUP BY dst),
h{k} AS MATERIALIZED (
    SELECT src AS page, sum(score) / sum(sum(score)) OVER () AS score
    FROM edges JOIN a{k} ON dst = a{k}.page GROUP BY src)""" for k in range(1, 11))

HUBS_AND_AUTHORITIES = f"""WITH {GRAPH}, h0 AS (SELECT page, 1e0 AS score FROM names), {_HITS_STEPS}
SELECT page, coalesce(h10.score, 0) AS hub, coalesce(a10.score, 0) AS authority
FROM names LEFT JOIN h10 USING (page) LEFT JOIN a10 USING (page)"""

TRIANGLES = f"""WITH {GRAPH},
ties AS MATERIALIZED (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
closed AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS page
    FROM ties a JOIN ties b ON a.dst = b.src JOIN ties c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst)
SELECT page, coalesce(around, 0) AS n_neighbours, coalesce(inside, 0) AS n_triangles,
       2 * n_triangles / nullif(n_neighbours * (n_neighbours - 1), 0) AS clustering
FROM names
LEFT JOIN (SELECT src AS page, count(*) AS around FROM ties GROUP BY src) USING (page)
LEFT JOIN (SELECT page, count(*) AS inside FROM closed GROUP BY page) USING (page)"""

LINK_PERIODS = f"""WITH {FETCHES},
versions AS (
    SELECT page AS src, if(gone, [], list_distinct(links)) AS links, fetched_at,
           lead(fetched_at) OVER by_time AS next_at, row_number() OVER by_time AS version
    FROM (SELECT * FROM fetches WHERE fetched_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY page, fetched_at ORDER BY change_id DESC) = 1)
    WINDOW by_time AS (PARTITION BY page ORDER BY fetched_at)),
runs AS (
    SELECT *, version - row_number() OVER (PARTITION BY src, dst ORDER BY version) AS run
    FROM (SELECT *, unnest(links) AS dst FROM versions))
SELECT src, dst, make_timestamp(epoch_us(min(fetched_at))) AS valid_from,
       make_timestamp(epoch_us(last(next_at ORDER BY version))) AS valid_to, count(*) AS n_versions
FROM runs GROUP BY src, dst, run"""

_SIGHTINGS_AND_PERIODS = f"{TIMED_SIGHTINGS}, periods AS ({LINK_PERIODS})"
_IN_PERIOD = "seen_at >= valid_from AND seen_at < coalesce(valid_to, 'infinity')"

SIGHTINGS_PER_PERIOD = f"""WITH {_SIGHTINGS_AND_PERIODS}
SELECT p.src, p.dst, valid_from, valid_to, count(seen_at) AS n_sightings,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM periods p LEFT JOIN timed t ON p.src = t.src AND p.dst = t.dst AND {_IN_PERIOD}
GROUP BY ALL"""

UNMATCHED_SIGHTINGS = f"""WITH {_SIGHTINGS_AND_PERIODS}
SELECT pair_id, seen_at, src, dst,
       CASE WHEN bool_and(seen_at < valid_from) THEN 'before'
            WHEN bool_and(seen_at > valid_from) THEN 'after' ELSE 'between' END AS place
FROM timed JOIN periods USING (src, dst)
GROUP BY pair_id, seen_at, src, dst HAVING NOT bool_or({_IN_PERIOD})"""

LINK_BURSTS = f"""WITH {TIMED_SIGHTINGS},
pauses AS (
    SELECT *, epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY dst ORDER BY seen_at))
              AS pause
    FROM timed),
bursts AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY dst ORDER BY seen_at) AS burst
    FROM pauses)
SELECT dst AS page, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS n_sightings
FROM bursts GROUP BY dst, burst"""
