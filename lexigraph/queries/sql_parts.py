"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

WORDS = r"regexp_extract_all(text, '[^ \t\n\r\f]+')"
FIELDS = r"regexp_extract_all(line, '[^\t-\r ]+')"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

CORPORA = f"""
stop AS (SELECT DISTINCT line AS word FROM stopword_lines WHERE line IS NOT NULL),
corpus AS (
    SELECT *, make_timestamp(epoch_us(written_at))::DATE AS day
    FROM (SELECT 'left' AS side, * FROM corpus_left
          UNION ALL SELECT 'right', * FROM corpus_right)),
tokens AS (SELECT * EXCLUDE (text), unnest({WORDS}) AS word FROM corpus),
kept AS (SELECT * FROM tokens ANTI JOIN stop USING (word))"""

SIDE_COUNTS = "count(*) FILTER (side = 'left') AS n_left, count(*) FILTER (side = 'right') AS n_right"
MIN_SIDE_COUNT = (
    "least(count(*) FILTER (side = 'left'), count(*) FILTER (side = 'right'))"
)

CRAWL = f"""
crawl AS (
    SELECT f[1] AS page, f[2:] AS links
    FROM (SELECT {FIELDS} AS f FROM adjacency_lines) WHERE len(f) > 0)"""

STATE = f"""
state AS (
    SELECT f[1] AS page, try_cast(f[2] AS DOUBLE) AS rank, f[3:] AS links
    FROM (SELECT {FIELDS} AS f FROM rank_state_lines)
    WHERE regexp_full_match(f[2], {DECIMAL_PATTERN}) AND isfinite(try_cast(f[2] AS DOUBLE))),
stored AS (SELECT page, max(rank) AS rank FROM state GROUP BY page)"""

FETCHES = f"""
fetches AS (
    SELECT f[1] AS page, f[2:] AS links, change_id, fetched_at, coalesce(gone, false) AS gone
    FROM (SELECT *, {FIELDS} AS f FROM recrawl_lines) WHERE len(f) > 0),
newest AS (
    SELECT *, count(DISTINCT change_id) OVER (PARTITION BY page) AS n_fetches FROM fetches
    QUALIFY row_number() OVER (
        PARTITION BY page ORDER BY fetched_at DESC NULLS LAST, change_id DESC) = 1)"""

RECRAWLED = f"""{CRAWL}, {FETCHES},
recrawled AS (
    SELECT page, coalesce(newest.links, old.links) AS links,
           CASE WHEN newest.page IS NULL THEN 'kept' WHEN old.page IS NULL THEN 'added'
                ELSE 'replaced' END AS status
    FROM (SELECT page, max(links) AS links FROM crawl GROUP BY page) old
    FULL JOIN newest USING (page) WHERE gone IS NOT true)"""

SIGHTINGS = r"""
sightings AS (
    SELECT DISTINCT * FROM link_pairs
    WHERE regexp_full_match(src, '[^\t-\r ]+') AND regexp_full_match(dst, '[^\t-\r ]+'))"""

TIMED_SIGHTINGS = f"""{SIGHTINGS},
timed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(seen_at)) AS seen_at)
    FROM sightings WHERE seen_at IS NOT NULL)"""

TIMED_FETCHES = f"""{FETCHES},
fetched AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
    FROM fetches WHERE fetched_at IS NOT NULL),
visits AS (
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY page, fetched_at ORDER BY change_id DESC) = 1)"""

TRUSTED = """
trusted AS (
    SELECT page FROM page_reviews SEMI JOIN names USING (page) WHERE NOT spam
    EXCEPT SELECT page FROM page_reviews WHERE spam)"""


def build_graph_ctes(source: str) -> str:
    """Build the ``names``, ``lists``, ``edges``, ``line_edges`` and ``size`` CTEs for ``source``.

    ``edges`` uses one adjacency list per page, while ``line_edges`` uses every source row.
    """
    return f"""
line_edges AS (SELECT page AS src, unnest(links) AS dst, len(links) AS degree FROM {source}),
lists AS (SELECT page, max(links) AS links FROM {source} GROUP BY page),
edges AS MATERIALIZED (SELECT page AS src, unnest(links) AS dst, len(links) AS degree FROM lists),
names AS MATERIALIZED (SELECT page FROM {source} UNION SELECT dst FROM line_edges),
size AS MATERIALIZED (SELECT count(*) AS n FROM {source})"""


GRAPH = f"{CRAWL}, {build_graph_ctes('crawl')}"


def build_pagerank_ctes(
    prefix: str,
    start: str = "SELECT page, 1e0 AS rank FROM names",
    base: str = "0.15e0 / (SELECT n FROM size)",
    damping: float = 0.85,
    first_edges: str = "edges",
) -> str:
    """Build the PageRank iteration CTEs ``<prefix>0`` to ``<prefix>10`` over ``names``.

    ``base`` may reference the previous iteration through the ``{previous}`` placeholder.
    """
    ctes = [f"{prefix}0 AS MATERIALIZED ({start})"]
    for k in range(1, 11):
        previous = f"{prefix}{k - 1}"
        ctes.append(f"""
{prefix}{k} AS MATERIALIZED (
    SELECT page, {base.format(previous=previous)} + {damping}e0 * coalesce(total, 0) AS rank
    FROM names LEFT JOIN (
        SELECT dst, sum(rank / degree) AS total
        FROM {first_edges if k == 1 else "edges"} JOIN {previous} ON src = page GROUP BY dst
    ) ON dst = page)""")
    return ",".join(ctes)


RANKS = f"{GRAPH}, {build_pagerank_ctes('r', first_edges='line_edges')}"

# Requires preceding ``names`` and ``links`` CTEs, where ``links`` has one (src, dst) row per link.
WEIGHTED_RANKS = f"""
edges AS MATERIALIZED (SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM links),
size AS MATERIALIZED (SELECT count(*) AS n FROM names),
{build_pagerank_ctes("r")}"""


def round_to_nine_digits(expr: str) -> str:
    """Return SQL that rounds the expression to nine significant digits."""
    return f"printf('%.8e', {expr})::DOUBLE"


def joined(list_expr: str) -> str:
    """Return SQL that joins a list with spaces; an empty or null list gives an empty string."""
    return f"coalesce(array_to_string({list_expr}, ' '), '')"
