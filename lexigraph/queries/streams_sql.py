"""DuckDB batch SQL equivalents of the final results of ``lexigraph.queries.streams``.

The streaming common-words result matches ``words_sql.COMMON_COUNTS``, and the link-bursts result
matches ``links_sql.LINK_BURSTS``.
"""

from lexigraph.queries.sql_parts import (
    CORPORA,
    FETCHES,
    RECRAWLED,
    SIGHTINGS,
    MIN_SIDE_COUNT,
    STATE,
    TIMED_FETCHES,
    TIMED_SIGHTINGS,
    WORDS,
    build_graph_ctes,
    joined,
    build_pagerank_ctes,
)

DAILY_COMMON_WORDS = f"""WITH {CORPORA}
SELECT day, word, {MIN_SIDE_COUNT} AS n
FROM (SELECT side, day, unnest({WORDS}) AS word FROM (SELECT DISTINCT * FROM corpus))
ANTI JOIN stop USING (word)
WHERE day IS NOT NULL GROUP BY day, word HAVING n > 0"""

FIRST_SHARED = f"""WITH {CORPORA}
SELECT word, CASE WHEN l < r THEN 'left' WHEN r < l THEN 'right' ELSE 'both' END AS first_side,
       least(l, r) AS first_at, greatest(l, r) AS shared_at
FROM (SELECT word, make_timestamp(epoch_us(min(written_at) FILTER (side = 'left'))) AS l,
             make_timestamp(epoch_us(min(written_at) FILTER (side = 'right'))) AS r
      FROM kept GROUP BY word)
WHERE l IS NOT NULL AND r IS NOT NULL"""

LATEST_ADJACENCY = f"""WITH {FETCHES}
SELECT page, change_id, gone, if(gone, '', {joined("links")}) AS links, n_fetches FROM newest"""

HOURLY_INLINKS = f"""WITH {SIGHTINGS}
SELECT date_trunc('hour', make_timestamp(epoch_us(seen_at))) AS hour_start, dst AS page,
       count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM sightings WHERE seen_at IS NOT NULL GROUP BY ALL"""

NEW_INLINKS = f"""WITH {SIGHTINGS}, {STATE}
SELECT dst AS page, count(*) AS n_sources, coalesce(sum(rank), 0) AS source_rank
FROM (SELECT src, dst FROM sightings WHERE src <> dst
      EXCEPT SELECT page, unnest(links) FROM state)
LEFT JOIN stored ON stored.page = src GROUP BY dst"""

REFRESHED_RANKS = f"""WITH {RECRAWLED}, {build_graph_ctes("recrawled")}, {build_pagerank_ctes("r")}
SELECT page, rank FROM r10"""

SIGHTING_LOG = f"""WITH {TIMED_SIGHTINGS},
valid AS (
    SELECT pair_id, if(max(seen_at) OVER (ORDER BY pair_id) > seen_at + INTERVAL 24 HOUR,
                       'late', 'logged') AS status
    FROM timed)
SELECT DISTINCT pair_id, make_timestamp(epoch_us(seen_at)) AS seen_at, src, dst,
       coalesce(status, 'invalid') AS status
FROM link_pairs LEFT JOIN valid USING (pair_id)"""

CONFIRMED_SIGHTINGS = f"""WITH {TIMED_SIGHTINGS}, {TIMED_FETCHES},
checked AS (
    SELECT pair_id, src, dst, count(change_id) AS n_checks,
           min(fetched_at) FILTER (NOT gone AND list_contains(links, dst)) AS confirmed_at
    FROM timed LEFT JOIN fetched
      ON page = src AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT pair_id, src, dst,
       CASE WHEN confirmed_at IS NOT NULL THEN 'confirmed'
            WHEN n_checks = 0 THEN 'unchecked' ELSE 'refuted' END AS status,
       n_checks, confirmed_at
FROM checked"""

FETCH_GAPS = f"""WITH {TIMED_FETCHES}
SELECT page, fetched_at, fetched_at + INTERVAL 168 HOUR AS due_at,
       lead(fetched_at) OVER (PARTITION BY page ORDER BY fetched_at) AS resumed_at
FROM visits
QUALIFY NOT gone AND due_at < max(fetched_at) OVER () AND coalesce(resumed_at > due_at, true)"""
