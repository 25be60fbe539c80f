"""Tests the license scan against running every rule on every text and comparing all detections."""

import random
import re

from lexigraph.llm import queries
from lexigraph.llm.license_rules import RULES, Evidence
from lexigraph.llm.licenses import detect_licenses, scan_licenses
from tests.frames import collect_by_key, collect_rows
from tests.llm.corpora import create_documents_df, has_no_python_udfs

NOTICES = [
    "This work is licensed under the GNU General Public License, version 3.",
    "GNU Lesser General Public License v2.1 or later",
    "Licensed under the Apache License, Version 2.0.",
    "CC BY-NC-SA 4.0",
    "cc by",
    "the MIT\tlicense",
    "SPDX-License-Identifier: MIT-0",
    "SPDX-License-Identifier: GPL-2.0-or-later",
    "Microsoft Reciprocal License",
    "Tous droits réservés",
    "submit licenses écc by \U0001f600",
    "GNU",
]


def reference_detections(text):
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    normalized = f" {' '.join(words)} "
    detections = [
        (
            index,
            rule,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
        )
        for index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(other, detection):
        (other_index, other_rule, other_start, other_end), (index, rule, start, end) = (
            other,
            detection,
        )
        if other_rule.evidence != rule.evidence:
            return (
                other_rule.evidence > rule.evidence
                and other_start < end
                and start < other_end
            )
        return (
            other_start <= start
            and end <= other_end
            and ((other_start, other_end) != (start, end) or other_index < index)
        )

    outcomes = [
        (*detection[1:], any(suppresses(other, detection) for other in detections))
        for detection in detections
    ]
    return len(words), outcomes


def reference_summary(text):
    n_words, detections = reference_detections(text)
    starts = [
        start for rule, start, _, _ in detections if rule.evidence == Evidence.PHRASE
    ]
    base_labels = {
        rule.label for rule, *_ in detections if rule.evidence == Evidence.PHRASE
    }
    labels = base_labels | {
        rule.label for rule, _, _, suppressed in detections if not suppressed
    }
    return (
        n_words,
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        max((rule.evidence for rule, *_ in detections), default=0) / max(Evidence),
    )


def test_scan_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " .. ", *NOTICES]
    texts += [
        rng.choice([" ", "\n", "--"]).join(rng.choices(NOTICES, k=5)) for _ in range(40)
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (5, texts[5])])

    result = scan_licenses(docs)
    assert collect_by_key(result) == {
        doc_id: reference_summary(text) for doc_id, text in enumerate(texts)
    }
    assert has_no_python_udfs(result)
    assert sorted(collect_rows(detect_licenses(docs))) == sorted(
        (doc_id, rule.label, rule.evidence, *outcome)
        for doc_id, text in enumerate(texts)
        for rule, *outcome in reference_detections(text)[1]
    )


def test_specific_signatures_suppress_general_ones_but_not_base_phrases(spark):
    rows = [(1, NOTICES[1]), (None, "see CC BY-NC-SA 4.0"), (3, "x cc by " * 30_000)]
    assert collect_by_key(scan_licenses(create_documents_df(spark, rows))) == {
        1: (9, 0, None, None, "", "lgpl-2.1-or-later", 0.6),
        None: (7, 1, 1, 1, "cc-by", "cc-by,cc-by-nc-sa", 0.6),
        3: (90_000, 30_000, 1, 89_998, "cc-by", "cc-by", 0.2),
    }


def test_every_pattern_alternative_contains_rule_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        required = rule.pattern
        while (stripped := re.sub(r"\([^()]*\)\??", " ", required)) != required:
            required = stripped
        assert all(rule.keyword in part.split() for part in required.split("|")), rule


def generate_matching_text(pattern, longest):
    """Generate a text that matches the pattern.

    Uses the first alternatives and omits optional parts. If ``longest`` is set, uses the last
    alternatives and includes every optional part.
    """

    def choose_alternative(alternatives, is_optional):
        return "" if is_optional and not longest else alternatives[-longest]

    text = f"(?:{pattern})".replace("[^ ]+){0,8}", "of this file)?")
    text = re.sub(r"\[(.+?)](\??)\+?", lambda m: choose_alternative(m[1], m[2]), text)
    text = re.sub(r"([^()])(\?)", lambda m: choose_alternative(m[1], m[2]), text)
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: choose_alternative(m[1].split("|"), m[2]),
            text,
        )
    return text


def test_every_rule_detects_its_generated_examples(spark):
    rows = [
        (n, generate_matching_text(RULES[n // 2].pattern, n % 2))
        for n in range(2 * len(RULES))
    ]
    detections = set(
        collect_rows(
            detect_licenses(create_documents_df(spark, rows)).drop("suppressed", "end")
        )
    )
    for n, text in rows:
        rule = RULES[n // 2]
        assert (
            re.fullmatch(rule.pattern, text)
            and (n, rule.label, rule.evidence, 0) in detections
        ), text


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    texts = collect_by_key(
        queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    expected = {doc_id: reference_summary(text) for doc_id, text in texts.items()}
    assert collect_by_key(queries.license_scan(spark, tiny_tables)) == expected
