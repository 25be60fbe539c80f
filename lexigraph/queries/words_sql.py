"""DuckDB SQL equivalents of ``lexigraph.queries.words``, over views named after the tables."""

from lexigraph.queries.sql_parts import CORPORA, SIDE_COUNTS, MIN_SIDE_COUNT, WORDS

_VOCABULARY = f"""{CORPORA},
vocabulary AS (SELECT word, {SIDE_COUNTS} FROM kept GROUP BY word),
shared AS (SELECT *, least(n_left, n_right) AS n FROM vocabulary WHERE n > 0)"""

_COUNT_LINES = """
counted AS (
    SELECT *, split_part(line, chr(9), 1) AS word, line[strpos(line, chr(9)) + 1:] AS written,
           try_cast(written AS BIGINT) AS n,
           CASE WHEN line IS NULL OR contains(line, chr(10)) OR contains(line, chr(13))
                THEN 'not_a_line'
                WHEN NOT contains(line, chr(9)) THEN 'no_tab'
                WHEN NOT regexp_full_match(written, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN n IS NULL THEN 'overflow' END AS reason
    FROM count_lines)"""

_SOURCES = f"""
sources AS (SELECT DISTINCT source FROM documents WHERE source IS NOT NULL),
used AS (
    SELECT source, word, count(*) AS n
    FROM (SELECT source, unnest({WORDS}) AS word FROM documents WHERE source IS NOT NULL)
    GROUP BY ALL)"""

COMMON_WORDS = f"WITH {_VOCABULARY} SELECT n, word FROM shared"

COMMON_COUNTS = f"WITH {_VOCABULARY} SELECT word, n_left, n_right, n FROM shared"

JOINT_VOCABULARY = f"WITH {_VOCABULARY} SELECT word, n_left, n_right FROM vocabulary"

TOP_COMMON_WORDS = f"""WITH {_VOCABULARY}
SELECT row_number() OVER (ORDER BY n DESC, word) AS position, n, word FROM shared
QUALIFY position <= 20"""

WORD_COUNTS = f"""WITH {CORPORA}
SELECT word, count(*) AS n FROM tokens WHERE side = 'left' GROUP BY word"""

TAGGED_TOKENS = f"WITH {CORPORA} SELECT side, line_id, word FROM kept"

SORTED_COUNTS = f"""WITH {_COUNT_LINES}
SELECT row_number() OVER (ORDER BY n DESC, word) AS position, n, word
FROM counted WHERE reason IS NULL"""

REJECTED_COUNTS = f"""WITH {_COUNT_LINES}
SELECT line_id, folder, line, reason FROM counted WHERE reason IS NOT NULL"""

MERGED_COUNTS = f"""WITH {_VOCABULARY}, {_COUNT_LINES}
SELECT word, try_cast(sum(old) AS BIGINT) AS n_stored, sum(new)::BIGINT AS n_new,
       try_cast(sum(old) + sum(new) AS BIGINT) AS n_total
FROM (SELECT word, n AS old, 0 AS new FROM counted WHERE reason IS NULL
      UNION ALL SELECT word, 0, n FROM shared)
GROUP BY word"""

# DuckDB lowercases one character at a time, so handle the two Unicode special cases (dotted
# capital I and final sigma) first.
_NORMALIZED_WORD = r"""lower(regexp_replace(
    replace(regexp_replace(word, '^\p{P}+|\p{P}+$', '', 'g'), chr(304), 'i' || chr(775)),
    '([\p{Lu}\p{Ll}]\p{Mn}*)\x{3A3}($|[^\p{L}\p{Mn}])', '\1' || chr(962) || '\2', 'g'))"""

NORMALIZED_COMMON_WORDS = f"""WITH {CORPORA}
SELECT word, {MIN_SIDE_COUNT} AS n
FROM (SELECT side, {_NORMALIZED_WORD} AS word FROM tokens)
ANTI JOIN (SELECT {_NORMALIZED_WORD} AS word FROM stop) USING (word)
WHERE word <> '' GROUP BY word HAVING n > 0"""

COMMON_WORD_PAIRS = f"""WITH {CORPORA}
SELECT first_word, second_word, {MIN_SIDE_COUNT} AS n
FROM (SELECT side, unnest(w) AS first_word, unnest(w[2:]) AS second_word
      FROM (SELECT side, {WORDS} AS w FROM corpus))
WHERE second_word IS NOT NULL
  AND first_word NOT IN (SELECT word FROM stop) AND second_word NOT IN (SELECT word FROM stop)
GROUP BY first_word, second_word HAVING n > 0"""

COMMON_WORDS_BY_SITE = f"""WITH {CORPORA}
SELECT site, row_number() OVER (PARTITION BY site ORDER BY n DESC, word) AS position, word, n
FROM (SELECT split_part(page, '/', 1) AS site, word, {MIN_SIDE_COUNT} AS n
      FROM kept WHERE page IS NOT NULL GROUP BY site, word HAVING n > 0)
QUALIFY position <= 10"""

OVERLAP_GROWTH = f"""WITH {CORPORA},
days AS (SELECT DISTINCT day FROM corpus WHERE day IS NOT NULL),
so_far AS (
    SELECT days.day, {MIN_SIDE_COUNT} AS n
    FROM days LEFT JOIN kept ON kept.day <= days.day GROUP BY days.day, word)
SELECT day, count(*) FILTER (n > 0) AS words_shared, sum(n)::BIGINT AS tokens_shared
FROM so_far GROUP BY day"""

SIMILARITY = f"""WITH {_VOCABULARY}
SELECT count(*) FILTER (n_left > 0) AS words_left, count(*) FILTER (n_right > 0) AS words_right,
       count(*) FILTER (n_left > 0 AND n_right > 0) AS words_shared,
       coalesce(sum(least(n_left, n_right)), 0)::BIGINT AS tokens_shared,
       words_shared / nullif(count(*), 0) AS jaccard,
       tokens_shared / sum(greatest(n_left, n_right)) AS weighted_jaccard,
       sum(n_left * n_right) / nullif(sqrt(sum(n_left ** 2) * sum(n_right ** 2)), 0) AS cosine
FROM vocabulary"""

DISTINCTIVE_WORDS = f"""WITH {_VOCABULARY},
sized AS (
    SELECT *, sum(n_left) OVER () AS a, sum(n_right) OVER () AS b,
           (n_left + n_right) / (a + b) AS p
    FROM vocabulary QUALIFY a > 0 AND b > 0)
SELECT word, n_left, n_right, if(n_left * b > n_right * a, 'left', 'right') AS side,
       2 * (if(n_left > 0, n_left * ln(n_left / (a * p)), 0)
            + if(n_right > 0, n_right * ln(n_right / (b * p)), 0)) AS score
FROM sized WHERE score >= 3.84"""

POWER_LAW_FIT = f"""WITH {CORPORA},
points AS (
    SELECT side, ln(count(*)) AS y,
           ln(row_number() OVER (PARTITION BY side ORDER BY count(*) DESC)) AS x
    FROM tokens GROUP BY side, word)
SELECT side, count(y) AS n_words,
       if(min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), -regr_slope(y, x), NULL) AS exponent,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (VALUES ('left'), ('right')) sides(side) LEFT JOIN points USING (side) GROUP BY side"""

STOPWORD_EFFECT = rf"""WITH {CORPORA}
SELECT entry, n_listed, regexp_full_match(entry, '[^ \t\n\r\f]+') AS usable, {SIDE_COUNTS}
FROM (SELECT line AS entry, count(*) AS n_listed FROM stopword_lines
      WHERE line IS NOT NULL GROUP BY line)
LEFT JOIN tokens ON word = entry GROUP BY entry, n_listed"""

STOPWORD_CANDIDATES = f"""WITH {CORPORA}
SELECT word, count(DISTINCT page) FILTER (side = 'left') AS pages_left,
       count(DISTINCT page) FILTER (side = 'right') AS pages_right
FROM kept GROUP BY word
HAVING pages_left > 0 AND 20 * pages_left >= (SELECT count(DISTINCT page) FROM corpus_left)
   AND pages_right > 0 AND 20 * pages_right >= (SELECT count(DISTINCT page) FROM corpus_right)"""

WORDS_IN_ALL_SOURCES = f"""WITH {_SOURCES}
SELECT word, min(used.n) AS n, sum(used.n)::BIGINT AS n_total FROM used
GROUP BY word HAVING count(*) = (SELECT count(*) FROM sources)"""

SOURCE_OVERLAP = f"""WITH {_SOURCES},
overlap AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS words,
           sum(least(a.n, b.n))::BIGINT AS occurrences
    FROM used a JOIN used b ON a.word = b.word AND a.source < b.source GROUP BY ALL)
SELECT source_a, source_b, coalesce(words, 0) AS words_shared,
       coalesce(occurrences, 0) AS tokens_shared
FROM (SELECT a.source AS source_a, b.source AS source_b
      FROM sources a JOIN sources b ON a.source < b.source)
LEFT JOIN overlap USING (source_a, source_b)"""

NEAR_SHARED_WORDS = f"""WITH {CORPORA},
counts AS (
    SELECT side, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_sides
    FROM kept GROUP BY side, word),
rests AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place
          FROM (SELECT DISTINCT word FROM counts))),
edits AS (
    SELECT a.word, b.word AS other FROM rests a JOIN rests b USING (place, rest)
    UNION SELECT word, rest FROM rests UNION SELECT rest, word FROM rests)
SELECT own.word, own.side, own.n AS n_word, count(*) AS n_matches,
       first(other ORDER BY theirs.n DESC, other) AS best_match, least(own.n, max(theirs.n)) AS n
FROM counts own JOIN edits USING (word)
JOIN counts theirs ON theirs.word = other AND theirs.side <> own.side
WHERE own.n_sides = 1 GROUP BY own.word, own.side, own.n"""

WORD_STEMS = f"""WITH {CORPORA},
forms AS (
    SELECT word, {SIDE_COUNTS} FROM (SELECT side, {_NORMALIZED_WORD} AS word FROM tokens)
    ANTI JOIN (SELECT {_NORMALIZED_WORD} AS word FROM stop) USING (word) WHERE word <> '' GROUP BY word),
prefixes AS (
    SELECT word, n, left(word, n) AS prefix, substr(word, n + 1, 1) AS successor
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS n FROM forms)),
trie AS (SELECT prefix, count(DISTINCT successor) AS variety FROM prefixes GROUP BY prefix),
peaks AS (
    SELECT word, prefix FROM prefixes JOIN trie USING (prefix)
    WINDOW along AS (PARTITION BY word ORDER BY n)
    QUALIFY n >= 3 AND variety > lag(variety) OVER along
        AND variety >= lead(variety, 1, 1) OVER along)
SELECT word, coalesce(max(prefix), word) AS stem, n_left, n_right
FROM forms LEFT JOIN peaks USING (word) GROUP BY word, n_left, n_right"""

COMMON_STEMS = f"""
SELECT * EXCLUDE (by_form), least(n_left, n_right) AS n, n - by_form AS n_gained
FROM (SELECT stem, count(*) AS n_forms, sum(n_left)::BIGINT AS n_left,
             sum(n_right)::BIGINT AS n_right, sum(least(n_left, n_right))::BIGINT AS by_form
      FROM ({WORD_STEMS}) GROUP BY stem)
WHERE n > 0"""
