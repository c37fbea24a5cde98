"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import re
import string
from random import Random

from caretables.llm import queries
from caretables.llm.secret_scan import (
    ScanConfig,
    find_secrets,
    find_frequent_identifiers,
    redact_secrets,
)
from tests.comparing import sort_rows, to_dicts, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

SAMPLE_CODE = """
def connect(settings):
    client = StorageClient(settings.endpoint, timeout=30)
    response = client.request("GET", "/v2/status")
    if response.status != 200:
        raise ConnectionError(response.message)
"""


def collect_findings(
    spark, texts: list[str], config: ScanConfig = ScanConfig()
) -> list[list[tuple[str, str]]]:
    """Return a list of (kind, matched text) findings for each input text."""
    spans = dict(
        to_sorted_tuples(
            find_secrets(make_documents_df(spark, enumerate(texts)), config)
        )
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_boundary_cases(spark):
    access_key, hex_key = "AKIA" + "A" * 16, "a1" * 12
    expected = {
        '😀é PassWD\' :  "aaaaaa"': [("assign", "PassWD' :  \"aaaaaa")],
        "token=aaaaa secret\t=aaaaaa ſecret=aaaaaa": [],
        "token=token=aaaaaa": [("assign", "token=token=aaaaaa")],
        f"x{access_key} {access_key[:-1]} {access_key.lower()}": [
            ("access", access_key)
        ],
        f"{hex_key[1:]} {hex_key.upper()} z{hex_key}z": [("hex", hex_key)],
        f"api_key={hex_key}": [("assign", f"api_key={hex_key}"), ("hex", hex_key)],
        f"{random_text(Random(1), 200_000)} {'key' * 100_000} {access_key}": [
            ("access", access_key)
        ],
    }
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_random_strings_are_flagged_only_after_sensitive_keyword(spark):
    rng = Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 48))
        )
        for _ in range(40)
    ]
    templates = [
        "Authorization: Bearer {0}",
        'signing_key = "{0}"  # was {0}',
        "db://admin:{0}@host",
        "pwd is {0}.",
    ]
    texts = [
        f"{SAMPLE_CODE}{templates[i % 4].format(key)}{SAMPLE_CODE}"
        for i, key in enumerate(keys)
    ]
    assert [findings[:1] for findings in collect_findings(spark, texts)] == [
        [("novel", key)] for key in keys
    ]
    assert not any(
        collect_findings(
            spark, [f"{SAMPLE_CODE}the key\nbuild = {key}{SAMPLE_CODE}" for key in keys]
        )
    )


def test_identifiers_and_placeholders_are_not_flagged(spark):
    non_secrets = [
        "defaultCredentialsProvider",
        "YourAccessTokenHere",
        "StorageClient.endpoint",
    ]
    non_secrets += ["aB1" * 9, "unpronounceable"]
    assert not any(
        collect_findings(
            spark,
            [f"{SAMPLE_CODE}auth = {value}{SAMPLE_CODE}" for value in non_secrets],
        )
    )


def test_frequent_corpus_identifiers_are_not_flagged(spark):
    identifier = "quuxZyxwvJibFjord"
    frequent_identifiers = find_frequent_identifiers(
        make_documents_df(
            spark,
            enumerate([f"call({identifier}, aB3xQ9zzTop)"] * 3 + ["rare_name", None]),
        )
    )
    assert frequent_identifiers == [identifier]
    assert collect_findings(spark, [f"auth = {identifier}"]) == [
        [("novel", identifier)]
    ]
    assert collect_findings(
        spark, [f"auth = {identifier}"], ScanConfig(frequent_identifiers)
    ) == [[]]


def test_redaction_masks_overlapping_spans_once_and_preserves_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, f"é token={'a1' * 12} and {'b2' * 12}."), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(
        [(1, "é [SECRET] and [SECRET]."), *EDGE_CASE_ROWS]
    )


def test_empty_table(spark):
    assert (
        collect_findings(spark, [])
        == find_frequent_identifiers(make_documents_df(spark, []))
        == []
    )


def test_query_counts_and_digests_match_reference_regexes(spark, tables):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

    def build_expected_row(doc_id: int, text: str) -> tuple:
        matches = {
            "assign": [
                match
                for match in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(match[2]) >= 6
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
            ],
        }
        spans = sorted(
            ((kind, *match.span()) for kind in matches for match in matches[kind]),
            key=lambda span: span[1],
        )
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *map(len, matches.values()),
            hashlib.sha256(serialised.encode()).hexdigest(),
        )

    expected = sort_rows(
        build_expected_row(**row)
        for row in to_dicts(run_sql(tables, "SELECT doc_id, text FROM documents"))
    )
    assert any(row[1] for row in expected)
    assert [
        row[:5] for row in to_sorted_tuples(queries.secret_findings(spark, tables))
    ] == expected
