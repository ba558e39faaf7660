"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import random
import re
import string

import pytest

from cartwheel.llm import queries
from cartwheel.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    learn_identifiers,
    redact_secrets,
)
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    write_documents,
    read_parquet_rows,
)
from tests.support import rows, values

HIGH_ENTROPY_TOKEN = "q7ZpX2vLw9KdR4mTnB8yHc3J"


def scan_spans(
    text: str, scanner: SecretScanner | None = None
) -> list[tuple[str, str]]:
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in (scanner or SecretScanner()).scan(text)
    ]


def brute_force_spans(text: str) -> list[str]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assign_regex, text, re.A | re.I)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "API_Key" : "abc.def"', [("assign", 'API_Key" : "abc.def')]),
        ("password=short", []),
        ("secret:token: abcdefg", []),
        ("to\N{KELVIN SIGN}en=abcdefg", []),
        ("AKIA" + "A" * 15, []),
        ("xAKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        ("a" * 23 + " " + "0f" * 12, [("hex", "0f" * 12)]),
        ("token=" + "ab" * 12, [("assign", "token=" + "ab" * 12), ("hex", "ab" * 12)]),
        (
            f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
        (
            f"auth {HIGH_ENTROPY_TOKEN} and again auth {HIGH_ENTROPY_TOKEN}",
            [("novel", HIGH_ENTROPY_TOKEN)] * 2,
        ),
        (f"the picture {HIGH_ENTROPY_TOKEN}", []),
        (f"the author {HIGH_ENTROPY_TOKEN}", []),
        (f"the key\n{HIGH_ENTROPY_TOKEN}", [("novel", HIGH_ENTROPY_TOKEN)]),
        (
            f"password:\r\n{' ' * 60}{HIGH_ENTROPY_TOKEN}",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
        (f"the key\n{generate_text(1, 20)}\n{HIGH_ENTROPY_TOKEN}", []),
        (
            f"auth {HIGH_ENTROPY_TOKEN}\n{generate_text(1, 20)} {HIGH_ENTROPY_TOKEN[::-1]}",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
    ],
)
def test_scanner_reports_expected_findings(text, expected):
    assert scan_spans(text) == expected


def test_detects_all_jwt_segments_including_signature():
    contents = [
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"12345678","name":"Made Up"}',
        random.Random(1).randbytes(32),
    ]
    parts = [
        base64.urlsafe_b64encode(content).decode().rstrip("=") for content in contents
    ]
    assert scan_spans(f"Authorization: Bearer {'.'.join(parts)}. Next") == [
        ("novel", part) for part in parts
    ]


@pytest.mark.parametrize(
    ("headers", "line_break"),
    [
        ("", "\n"),
        ("", "\r\n    "),
        ("", "\\n"),
        ("", '\\n" +\n  "'),
        (f"\nComment: {generate_text(1, 12)}\n", "\n"),
    ],
)
def test_detects_entire_private_key_body(headers, line_break):
    for size in range(1150, 1200):
        body = base64.b64encode(random.Random(size).randbytes(size)).decode()
        lines = [
            f"-----BEGIN PRIVATE KEY-----{headers}",
            *re.findall(".{1,64}", body),
            "-----END PRIVATE KEY-----",
        ]
        assert (
            "".join(
                secret.replace(line_break, "")
                for _, secret in scan_spans(line_break.join(lines))
            )
            == body
        )


def test_flags_random_strings_but_not_identifiers():
    rng = random.Random(1)
    sizes = [*range(20, 120), 3000]
    random_strings = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=size))
        for size in sizes
    ]
    assert all(
        scan_spans(f"client.auth('{secret}')") == [("novel", secret)]
        for secret in random_strings
    )
    names = "getUserAccessToken YOUR_API_KEY_HERE load_from_environment /etc/ssl/private/server internationalization"
    assert not any(
        scan_spans(f"client.auth('{name}')") for name in [*names.split(), "x" * 30]
    )


def test_context_and_learned_identifiers_suppress_false_positives(spark):
    name = "ZqxjvwkyuQwzfkjvxy"
    default_scanner = SecretScanner()
    assert scan_spans(f"auth({name})", default_scanner) == [("novel", name)]
    assert (
        scan_spans(f"import Zqxjvwkyu, Qwzfkjvxy\nauth({name})", default_scanner) == []
    )
    documents = [(i, f"token of {name} is {HIGH_ENTROPY_TOKEN}") for i in range(3)] + [
        (3, "token rarely"),
        (4, None),
    ]
    identifiers = learn_identifiers(make_corpus(spark, documents))
    assert identifiers == ("token", "Qwzfkjvxy", "Zqxjvwkyu")
    assert scan_spans(f"auth({name})", SecretScanner(identifiers)) == []


def test_redaction_masks_values_once_and_preserves_other_text(spark):
    long_text = generate_text(1, 30_000)
    unredacted = [
        (1, f'é token = "{"ab" * 20}" and auth {HIGH_ENTROPY_TOKEN}.'),
        (2, f"{long_text} passwd=hunter22"),
    ]
    redacted = redact_secrets(
        make_corpus(spark, unredacted + make_edge_case_rows(), clashing=True),
        SecretScanner(),
    )
    expected = [
        (1, 'é token = "[SECRET]" and auth [SECRET].'),
        (2, f"{long_text} passwd=[SECRET]"),
    ]
    assert values(redacted) == values(
        make_corpus(spark, expected + make_edge_case_rows(), clashing=True)
    )
    assert all(
        row["secrets"] == [] for row in rows(find_secrets(redacted, SecretScanner()))
    )


@pytest.mark.parametrize("filled", [True, False])
def test_secrets_report_matches_brute_force(spark, given_data, tmp_path, filled):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(given_data, "documents")
    ] + make_edge_case_rows()
    documents = (
        [*documents, (-1, f"😀 AKIA{'0' * 30} Secret='{'1' * 30}'")] if filled else []
    )
    expected = []
    for doc_id, text in documents:
        spans = brute_force_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    report = queries.document_secrets(spark, write_documents(tmp_path, documents))
    assert sorted(values(report, *report.columns[:6]), key=repr) == sorted(
        expected, key=repr
    )
