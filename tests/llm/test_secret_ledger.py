"""Test that secret scans match Python's regex results and that the ledger avoids redundant scans."""

import hashlib
import re
from dataclasses import replace

import pytest

from lexigraph.llm import queries, secret_ledger
from lexigraph.llm.secret_ledger import SecretLedger
from lexigraph.llm.secret_rules import BASE_RULES, RULES
from tests.calls import spy_on
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm.corpora import create_documents_df, has_no_python_udfs

# All credentials in this file are fake test data.
HEX_SECRET = "0123456789abcdef01234567"
TEXTS = [
    None,
    "",
    f'\U0001f600 é Token = "{HEX_SECRET}" and {HEX_SECRET[:-1]}',
    "token=token = abcdef; PASSWORD': 'hunter22' api_key:short",
    f"AKIA{'A' * 15} AKIA{'1' * 24}",
    "toKen=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----\nmadeUP==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'x' * 36} glpat-{'x' * 20} xoxb-{'x' * 10} sk_live_{'x' * 20} AIza{'x' * 35}",
    f"Bearer eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8} ftp://user:made-up@host.example",
    f"padding {HEX_SECRET} " * 20_000,
]


def reference_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, (rule.kind, *match.span()))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


@pytest.mark.usefixtures("as_if_large")
def test_scan_returns_expected_spans_for_every_row(spark, ledger):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[3])]
    rows += [(100 + n, TEXTS[4]) for n in range(20)]
    result = ledger.scan(create_documents_df(spark, rows))
    actual = [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in collect_rows(result)
    ]
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert dict(actual)[3] == [("assign", 22, 42)]
    assert dict(actual)[4] == [("access", 20, 48), ("hex", 24, 48)]
    assert has_no_python_udfs(result)


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan_and_count_pairs(rows, rules):
        versions_df = create_df(spark, rows, "path string, commit int, text string")
        actual = collect_rows(ledger.scan(versions_df, ["path", "commit"], rules))
        assert sorted(actual) == sorted(
            (*key, reference_spans(text, rules)) for *key, text in rows
        )
        return sum(
            len(scanned_rules) for _, scanned_rules in collect_rows(ledger.scanned())
        )

    history = [("a", 1, TEXTS[2]), ("copy of a", 1, TEXTS[2]), ("b", 1, TEXTS[3])]
    assert scan_and_count_pairs(history, BASE_RULES) == 2 * 3
    history += [("a", 2, TEXTS[4]), ("b", 2, TEXTS[3])]
    assert scan_and_count_pairs(history, BASE_RULES) == 3 * 3
    stricter_rules = [replace(BASE_RULES[0], min_length=12), *BASE_RULES[1:]]
    assert scan_and_count_pairs(history, stricter_rules) == 3 * 3 + 3
    assert scan_and_count_pairs(history, BASE_RULES) == 3 * 3 + 3


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_scanned_before_the_first_shuffle(spark, ledger, monkeypatch):
    scans = spy_on(monkeypatch, secret_ledger, "_scan")
    ledger.scan(create_documents_df(spark, [(1, HEX_SECRET)]))
    plan = scans[0]._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange hash"
        not in plan[plan.index("regexp_extract_all") : plan.index("Scan")]
    )


def test_interrupted_scan_is_rerun(spark, ledger, tmp_path):
    (tmp_path / "ledger" / "scan-00000" / "findings").mkdir(parents=True)
    assert collect_by_key(
        ledger.scan(create_documents_df(spark, [(1, HEX_SECRET)]))
    ) == {1: [("hex", 0, 24)]}


def test_empty_input(spark, ledger):
    assert ledger.scan(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def summarize_findings(text):
        base_spans = reference_spans(text, BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (*counts, digest, format_spans(reference_spans(text)))

    texts = collect_by_key(
        queries.read_table(spark, tiny_tables, "documents").select("doc_id", "text")
    )
    expected = {doc_id: summarize_findings(text) for doc_id, text in texts.items()}
    assert collect_by_key(queries.secret_scan(spark, tiny_tables)) == expected
