"""License detection using ordered regex rules.

Each text is normalized to lower-case words. A keyword prefilter selects the few rules that can
match, and only those are evaluated. A detection is then suppressed if it overlaps a higher-priority
detection or is contained in another detection of the same priority.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.documents import ascii_lower, text_or_empty
from lexigraph.llm.license_rules import RULES, Evidence, LicenseRule
from lexigraph.llm.matches import explode_match_spans, extract_matches_with_deltas

# Runs of ASCII characters other than digits and lower-case letters, except a single space.
_SEPARATOR_PATTERN = (
    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]{2,}|[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]"
)
_DOCUMENT_COLUMNS = ("doc_id", "content", "n_words")


def detect_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, label, priority, start, end, suppressed)`` for every rule match.

    Positions are zero-based word offsets, end exclusive. Ties on span and priority go to the
    earlier rule.
    """
    detections = _detect_and_resolve_overlaps(docs, rules).filter(
        F.col("label").isNotNull()
    )
    return detections.select(
        "doc_id", "label", "priority", "start", "end", "suppressed"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Summarize license detections per document.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.

    The base columns describe ``Evidence.PHRASE`` matches, which are reported even if suppressed.
    ``labels`` also includes all unsuppressed detections, and ``score`` is the highest evidence
    level scaled to [0, 1]. A text with no detections, including a null text, has empty labels and
    null positions. Rows are deduplicated by ID and text; the ID may be null. Texts may have any
    length, other columns are ignored, and empty input produces an empty result.
    """
    is_base = F.col("priority") == int(Evidence.PHRASE)
    base_start = F.when(is_base, F.col("start"))
    max_priority = F.coalesce(F.max("priority"), F.lit(0))
    return (
        _detect_and_resolve_overlaps(docs, rules)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _collect_labels_where(is_base).alias("base_labels"),
            _collect_labels_where(is_base | ~F.col("suppressed")).alias("labels"),
            (max_priority / int(max(Evidence))).alias("score"),
        )
        .drop("content")
    )


def _detect_and_resolve_overlaps(
    docs: DataFrame, rules: Sequence[LicenseRule]
) -> DataFrame:
    """Return all detections with a ``suppressed`` flag.

    A candidate rule with no matches, or a document with no candidate rules, yields a row with a
    null label.
    """
    rule_struct = _nested_literal(
        [rule._asdict() for rule in rules],
        "array<struct<label: string, evidence: int, pattern: string>>",
    )[F.col("rule")]
    # Every word is preceded by a space, so counting the spaces in a span gives its word count.
    pattern = F.concat(F.lit(" (?:"), rule_struct["pattern"], F.lit(")(?= )"))
    matches = extract_matches_with_deltas(F.col("words"), pattern, _count_spaces)
    matched_rule = F.when(F.col("match").isNotNull(), rule_struct)
    return (
        explode_match_spans(
            _prefilter_by_keyword(docs, rules), [*_DOCUMENT_COLUMNS, "rule"], matches
        )
        .withColumns(
            {"label": matched_rule["label"], "priority": matched_rule["evidence"]}
        )
        .withColumn("suppressed", _is_contained() | _overlaps_higher_priority())
    )


def _prefilter_by_keyword(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Pair each document's normalized ``words`` with every ``rule`` whose keyword it contains.

    A document with no keywords yields one row with a null ``rule``.
    """
    rule_ids_by_keyword: dict[str, list[int]] = {}
    for rule_id, rule in enumerate(rules):
        rule_ids_by_keyword.setdefault(rule.keyword, []).append(rule_id)
    keyword_map = _nested_literal(rule_ids_by_keyword, "map<string, array<int>>")
    padded = F.concat(F.lit(" "), ascii_lower(text_or_empty()), F.lit(" "))
    keywords = F.array_intersect(F.split("words", " "), F.map_keys(keyword_map))
    texts = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("content"),
        F.regexp_replace(padded, _SEPARATOR_PATTERN, " ").alias("words"),
    )
    return texts.withColumn(
        "n_words", (_count_spaces(F.col("words")) - 1).cast("long")
    ).withColumn(
        "rule",
        F.explode_outer(
            F.flatten(F.transform(keywords, lambda word: keyword_map[word]))
        ),
    )


def _is_contained() -> Column:
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "priority")
        .orderBy("start", F.desc("end"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.max("end").over(preceding_window) >= F.col("end"), F.lit(False))


def _overlaps_higher_priority() -> Column:
    """Return whether a higher-priority detection overlaps this one on either side."""
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS)
    is_suppressed = F.lit(False)
    for level in map(int, sorted(Evidence)[:-1]):
        is_higher = F.col("priority") > level
        last_end = F.max(F.when(is_higher, F.col("end"))).over(
            doc_window.orderBy("start")
        )
        next_start = F.min(F.when(is_higher, F.col("start"))).over(
            doc_window.orderBy(F.desc("start"))
        )
        overlaps = (last_end > F.col("start")) | (next_start < F.col("end"))
        is_suppressed = F.when((F.col("priority") == level) & overlaps, True).otherwise(
            is_suppressed
        )
    return is_suppressed


def _collect_labels_where(condition: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
