"""DuckDB SQL equivalents of ``lexigraph.queries.pages``, over views named after the tables."""

from lexigraph.queries.sql_parts import (
    CORPORA,
    GRAPH,
    RANKS,
    STATE,
    TIMED_FETCHES,
    WEIGHTED_RANKS,
    WORDS,
)

RANK_WEIGHTED_WORDS = f"""WITH {CORPORA}, {RANKS}
SELECT word, least(sum(rank) FILTER (side = 'left'), sum(rank) FILTER (side = 'right')) AS weight
FROM kept JOIN r10 USING (page) GROUP BY word HAVING count(DISTINCT side) = 2"""

SEARCH_RESULTS = f"""WITH {CORPORA}, {STATE},
terms AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_words
    FROM (SELECT DISTINCT search_id, unnest({WORDS}) AS word FROM search_lines)
    ANTI JOIN stop USING (word)),
matches AS (
    SELECT search_id, page FROM terms JOIN kept USING (word) WHERE page IS NOT NULL
    GROUP BY search_id, page, n_words HAVING count(DISTINCT word) = n_words)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY rank DESC, page) AS position,
       page, rank
FROM (SELECT search_id, page, coalesce(rank, 0) AS rank FROM matches LEFT JOIN stored USING (page))
QUALIFY position <= 10"""

LINK_WORD_OVERLAP = f"""WITH {CORPORA}, {GRAPH},
bags AS MATERIALIZED (SELECT page, word, count(*) AS n FROM kept GROUP BY ALL)
SELECT src, dst, count(b.n) AS words_shared,
       sum(least(a.n, coalesce(b.n, 0)))::BIGINT AS tokens_shared
FROM (SELECT DISTINCT src, dst FROM edges SEMI JOIN bags ON page = dst WHERE src <> dst)
JOIN bags a ON a.page = src LEFT JOIN bags b ON b.page = dst AND b.word = a.word
GROUP BY src, dst"""

WORD_RANKS = f"""WITH {CORPORA},
placed AS MATERIALIZED (
    SELECT word, lead(word) OVER (PARTITION BY row_id ORDER BY place) AS following
    FROM (SELECT row_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
          FROM (SELECT row_number() OVER () AS row_id, {WORDS} AS w FROM corpus_left))
    ANTI JOIN stop USING (word)),
links AS (
    SELECT word AS src, following AS dst FROM placed WHERE word <> following
    UNION ALL SELECT following, word FROM placed WHERE word <> following),
names AS MATERIALIZED (SELECT DISTINCT word AS page FROM placed),
{WEIGHTED_RANKS}
SELECT page AS word, rank FROM r10"""

WORD_POSTINGS = f"""WITH {CORPORA},
counts AS (SELECT word, page, count(*) AS n FROM kept WHERE page IS NOT NULL GROUP BY word, page)
SELECT *, count(*) OVER (PARTITION BY word) AS n_pages,
       n * ln((SELECT count(DISTINCT page) FROM counts) / n_pages) AS weight
FROM counts"""

DATED_LINES = f"""WITH {CORPORA}, {TIMED_FETCHES},
lines AS (
    SELECT DISTINCT side, line_id, page, make_timestamp(epoch_us(written_at)) AS written_at
    FROM corpus)
SELECT lines.*, CASE gone WHEN true THEN 'gone' WHEN false THEN 'live' ELSE 'unknown' END AS state,
       change_id, fetched_at, if(gone, 0, len(links)) AS n_links
FROM lines ASOF LEFT JOIN visits ON lines.page = visits.page AND written_at >= fetched_at"""
