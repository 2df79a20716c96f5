"""Test secret detection and redaction. All credentials, accounts and hosts in this file are fake."""

import random
import re

from shelfgap.llm import queries
from shelfgap.llm.secret_scan import MAX_LINK_DISTANCE, find_secrets, redact_secrets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_documents,
    make_documents_df,
    normalize_rows,
    sha256,
)

ACCESS_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "madeUP/0" * 5
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    spans_by_doc = dict(
        find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_low_confidence_matches_are_reported_only_in_combination(spark):
    cases = {
        "user: ann": [],
        "pwd=hunter2": [],
        "user=ann host=db.invalid https://docs.invalid/start": [],
        "pwd=hunter2 pass=hunter3": [],
        "https://git.invalid/commit/0123456789abcdef0123": [
            ("hex", "0123456789abcdef0123")
        ],
        "😀 user: ann\npwd=hunter2": [
            ("account", "user: ann"),
            ("password", "pwd=hunter2"),
        ],
        "postgres://ann:hunter2@db.invalid:5432/x": [
            ("userinfo", "ann:hunter2"),
            ("url", "db.invalid:5432"),
        ],
        BARE_KEY: [],
        f"{ACCESS_ID} {BARE_KEY}": [("access", ACCESS_ID), ("key", BARE_KEY)],
        "host=db.invalid token=made-up-token": [
            ("host", "host=db.invalid"),
            ("assign", "token=made-up-token"),
        ],
    }
    assert scan_texts(spark, cases) == list(cases.values())


def test_matches_are_not_linked_across_scopes_or_beyond_max_distance(spark):
    separators = [
        "\n\n",
        "\r\n \r\n",
        "\n[other]\n",
        " " * (MAX_LINK_DISTANCE + 1),
        " " * MAX_LINK_DISTANCE,
    ]
    texts = [
        f"{'é' * prefix_length} user=ann{separator}pwd=hunter2"
        for prefix_length in (0, 195)
        for separator in separators
    ]
    assert [len(spans) for spans in scan_texts(spark, texts)] == [0, 0, 0, 0, 2] * 2


def test_high_confidence_spans_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFG1",
        "0123abcd",
        "😀",
        "\n",
        "x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, [1] * 10 + [5, 1, 1, 1], k=120)))
        for doc_id in range(300)
    ]
    rows += [
        (300, "é 0123456789abcdef user=ann pwd=hunter2\n" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    findings = find_secrets(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, [tuple(span)[:3] for span in row.spans if not span.is_weak])
        for row in findings
    ]
    assert sorted(actual) == sorted(
        (doc_id, find_high_confidence_spans(text))
        for doc_id, text in normalize_rows(rows)
    )
    assert max(len(row.spans) for row in findings) == 60_000


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    rows = [
        (1, '😀 token = "0123456789abcdef0123" and ' + ACCESS_ID),
        (2, "0123456789abcdef" + ACCESS_ID + "."),
        (3, "😀ö 0123456789abcdef\n" * 20_000 + "z" * 5000),
    ]
    expected = [
        (1, '😀 [REDACTED]" and [REDACTED]'),
        (2, "[REDACTED]."),
        (3, "😀ö [REDACTED]\n" * 20_000 + "z" * 5000),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    assert_documents(
        redact_secrets(docs_df),
        docs_df,
        expected + [row for row in EDGE_CASE_ROWS if row[0] is not None],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_secrets(no_documents).count() == redact_secrets(no_documents).count() == 0
    )


def test_secret_report_matches_brute_force(spark, data_dir, standard_texts):
    def build_report_row(doc_id, spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES),
            sha256(serialized),
            serialized,
            0,
        )

    expected = [
        build_report_row(doc_id, find_high_confidence_spans(text))
        for doc_id, text in standard_texts.items()
    ]
    assert_same_rows(queries.secret_report(spark, data_dir).collect(), expected)
