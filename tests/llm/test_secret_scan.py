"""Tests for secret scanning and the scan ledger. All keys, tokens and passwords here are fake."""

import hashlib
import re

import pytest

from sectorpulse import filesystem
from sectorpulse.llm.queries import secret_findings
from sectorpulse.llm.secret_scan import BASE_RULES, PLACEHOLDER, RULES, ScanLedger, Rule
from tests.faults import InjectedError, fail_on_call
from tests.llm.builders import make_documents_df, generate_text, read_table_rows

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X" * 14


@pytest.fixture
def ledger(spark, tmp_path) -> ScanLedger:
    return ScanLedger(spark, str(tmp_path))


def base_digest(text: str) -> tuple:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_rule = [
        [
            match.span()
            for match in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
            if len(match[2]) >= 12
        ],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    ]
    findings = sorted(
        (start, rule_idx, end)
        for rule_idx, spans in enumerate(spans_by_rule)
        for start, end in spans
    )
    serialized = ",".join(
        f"{('assign', 'access', 'hex')[rule_idx]}:{start}:{end}"
        for start, rule_idx, end in findings
    )
    return *map(len, spans_by_rule), hashlib.sha256(serialized.encode()).hexdigest()


def test_sample_findings_match_reference_scan(spark, training_data):
    expected = [
        (row["doc_id"], *base_digest(row["text"]))
        for row in read_table_rows(training_data, "documents")
    ]
    assert any(sum(row[1:4]) for row in expected)
    assert sorted(
        row[:5] for row in secret_findings(spark, training_data).collect()
    ) == sorted(expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "password=twelve-chars": (1, 0, 0, "assign:0:21"),
        "password=eleven-char": (0, 0, 0, ""),
        f'🦩 "ApiKey" : "{ACCESS}"': (1, 1, 0, "assign:3:32,access:14:32"),
        f"{HEX}api_key={HEX}": (1, 0, 2, "hex:0:17,assign:16:40,hex:24:40"),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = secret_findings(spark, str(tmp_path)).sort("doc_id").collect()
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in cases.values()
    ]
    assert [row[1:] for row in results] == expected


def test_reports_spans_for_edge_case_rows(spark, ledger):
    long_text = generate_text(200_000, 0)
    cases = {
        None: [],
        "": [],
        f"🦩 TOKEN = '{HEX}'": [("assign", 2, 27), ("hex", 11, 27)],
        f"{HEX[1:]} {ACCESS[:-1]} token=secret: long-enough-value to\u212aen=long-enough-value": [],
        f"{long_text} {ACCESS}": [("access", len(long_text) + 1, len(long_text) + 19)],
        "db://user:made-up@host": [("url_password", 10, 17)],
        "ghp_" + "x" * 36: [("service_token", 0, 40)],
        ".".join(["eyJ" + "x" * 10] * 3): [("web_token", 0, 41)],
        "-----BEGIN PRIVATE KEY-----\nmade-up\n-----END PRIVATE KEY-----": [
            ("private_key", 0, 61)
        ],
    }
    rows = [*enumerate(cases), (None, HEX), (99, HEX), (99, HEX)]
    results = ledger.scan(make_documents_df(spark, rows)).sort("doc_id").collect()
    assert [row.findings for row in results] == [
        [("hex", 0, 16)],
        *cases.values(),
        *[[("hex", 0, 16)]] * 2,
    ]


@pytest.mark.parametrize("bait", ["eyJ-", "://a", "token ", "-----BEGIN "])
def test_repeated_partial_matches_do_not_cause_excessive_backtracking(bait):
    token = ".".join(["eyJ" + "x" * 10] * 3)
    text = f"{bait * 300_000} {token}"
    assert [span for rule in RULES for span in rule.spans(text)] == [
        (len(text) - len(token), len(text))
    ]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(rules, *versions):
        ledger = ScanLedger(spark, str(tmp_path), rules)
        versions_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        findings_df = ledger.scan(versions_df, key=["path", "revision"])
        counts = [
            len(row.findings) for row in findings_df.sort("path", "revision").collect()
        ]
        return counts, sum(len(entry.rules) for entry in ledger.entries().collect())

    history = [("a", 1, HEX), ("a", 2, "removed"), ("copy", 1, HEX)]
    assert (
        run_scan(BASE_RULES, *history)
        == run_scan(BASE_RULES, *history)
        == ([1, 0, 1], 6)
    )
    history += [("moved", 1, HEX), ("new", 1, ACCESS)]
    assert run_scan(BASE_RULES, *history) == ([1, 0, 1, 1, 1], 9)
    assert run_scan([*BASE_RULES[:2], Rule("hex", "[0-9a-f]{32,}")], *history) == (
        [0, 0, 0, 0, 1],
        12,
    )
    assert run_scan(BASE_RULES, *history) == ([1, 0, 1, 1, 1], 12)


def test_interrupted_scan_commits_no_ledger_entries(spark, ledger, monkeypatch):
    docs_df = make_documents_df(spark, [(1, HEX)])
    fail_on_call(monkeypatch, filesystem, "mark", 1)
    with pytest.raises(InjectedError):
        ledger.scan(docs_df)
    assert ledger.entries().isEmpty()
    assert ledger.scan(docs_df).collect() == [(1, [("hex", 0, 16)])]


def test_redaction_removes_secrets_and_preserves_other_text(spark, ledger, as_if_large):
    docs_df = make_documents_df(
        spark,
        enumerate(
            [None, "", "plain", f"é password={HEX}xyz and {ACCESS}, db://u:made-up@h"]
        ),
    )
    redacted_df = ledger.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    texts = [row.text for row in redacted_df.sort("doc_id").collect()]
    assert texts == [
        None,
        "",
        "plain",
        f"é password={PLACEHOLDER} and {PLACEHOLDER}, db://u:{PLACEHOLDER}@h",
    ]
    assert not any(rule.spans(texts[-1]) for rule in RULES)


def test_single_scan_reports_key_name_but_redacts_it_only_inside_another_secret(
    spark, ledger
):
    docs_df = make_documents_df(
        spark, enumerate(["token=not-a-real-one", "db://u:token=not-a-real-one@h"])
    )
    findings = [row.findings for row in ledger.scan(docs_df).sort("doc_id").collect()]
    assert findings == [
        [("assign", 0, 20)],
        [("assign", 7, 27), ("url_password", 7, 27)],
    ]
    texts = [row.text for row in ledger.redact(docs_df).sort("doc_id").collect()]
    assert texts == [f"token={PLACEHOLDER}", f"db://u:{PLACEHOLDER}@h"]
    assert ledger.entries().count() == 2


def test_empty_table(spark, ledger):
    assert ledger.scan(make_documents_df(spark, [])).collect() == []
