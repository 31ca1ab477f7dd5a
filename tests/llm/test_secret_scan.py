"""Secret scanning tests. All credentials are fake: the keys are dummy bytes in a valid structure."""

import base64
import hashlib
import json
import textwrap
import time

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    generate_text,
)
from tests.llm.statements import assert_matches_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm.queries import secret_findings
from tillworks.llm.queries_sql import SECRET_COUNTS_SQL
from tillworks.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)


def make_dummy_bytes(length):
    return hashlib.shake_128(b"made up").digest(length)


def encode_der(tag, *parts):
    content = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(content)])
            if len(content) < 128
            else b"\x82" + len(content).to_bytes(2)
        )
        + content
    )


def encode_length_prefixed(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_base64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text)
        if span.kind not in PATTERN_KINDS
    ]


ALGORITHM_OID = encode_der(0x06, b"\x2b\x65\x70")
PRIVATE_KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, make_dummy_bytes(129))] * 8
    ),
    "dsa_key": encode_der(
        0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, make_dummy_bytes(65))] * 5
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, make_dummy_bytes(32)),
        encode_der(0xA0, ALGORITHM_OID),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        encode_der(0x30, ALGORITHM_OID),
        encode_der(0x04, encode_der(0x04, make_dummy_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30, ALGORITHM_OID, encode_der(0x30, encode_der(0x04, make_dummy_bytes(8)))
        ),
        encode_der(0x04, make_dummy_bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(make_dummy_bytes(51), make_dummy_bytes(136)),
}
SIGNED_JWT = make_jwt({"alg": "HS256"}, make_dummy_bytes(32))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_KEY' : 'abc.de' x", [("assign", 2, 20)]),
        ("passwd=short", []),
        ("token=token: abcdefgh", []),
        ("ſecret=abcdefgh to\u212aen=abcdefgh password\t=abcdefgh", []),
        ("AKIA" + "X" * 15 + " xAKIA" + "X" * 16, [("access", 21, 41)]),
        ("f" * 23 + " " + "0" * 24 + "F", [("hex", 24, 48)]),
        ("secret=" + "a" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_patterns(text, spans):
    assert find_secrets(text) == spans


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_private_keys_in_supported_encodings(kind):
    lines = textwrap.wrap(encode_base64(PRIVATE_KEYS[kind]), 64)
    for encoded_key in (
        encode_base64(PRIVATE_KEYS[kind]),
        PRIVATE_KEYS[kind].hex().upper(),
        "\r\n  ".join(lines),
        "\\n".join(lines),
    ):
        assert find_validated_secrets(f"é key: {encoded_key}\nand more words") == [
            (kind, encoded_key)
        ]
    escaped_key = "\\n".join(lines)
    assert find_validated_secrets(
        f'"-----BEGIN KEY-----\\n{escaped_key}\\n-----END KEY-----"'
    ) == [(kind, escaped_key)]
    base64_pem = encode_base64(
        "\n".join(["-----BEGIN KEY-----", *lines, "-----END KEY-----"]).encode()
    )
    assert find_validated_secrets(f"data: {base64_pem} end") == [(kind, base64_pem)]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_truncated_keys_fail_validation(kind):
    assert find_validated_secrets(encode_base64(PRIVATE_KEYS[kind][:-4])) == []


def test_malformed_keys_and_non_secret_data_fail_validation():
    wrong_inner_length = PRIVATE_KEYS["rsa_key"].replace(
        b"\x02\x82\x00\x81", b"\x02\x82\x00\x80", 1
    )
    public_key = encode_der(
        0x30, encode_der(0x30, ALGORITHM_OID), encode_der(0x03, make_dummy_bytes(33))
    )
    digest = encode_der(
        0x30,
        encode_der(0x30, ALGORITHM_OID, encode_der(0x05)),
        encode_der(0x04, make_dummy_bytes(32)),
    )
    for data in (
        wrong_inner_length,
        public_key,
        digest,
        make_dummy_bytes(600),
        generate_text(1, 50).encode(),
        b"\x30\x80" * 400,
    ):
        assert (
            find_validated_secrets(f"{encode_base64(data)} {data.hex().upper()}") == []
        )


def test_jwt_requires_valid_header_and_matching_signature_length():
    assert find_validated_secrets(f"see example.org.{SIGNED_JWT}.") == [
        ("signed_token", SIGNED_JWT)
    ]
    for header, length in (
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
        ({"alg": 5}, 32),
    ):
        assert find_validated_secrets(make_jwt(header, make_dummy_bytes(length))) == []


def test_scans_long_repetitive_text_in_linear_time():
    start_time = time.process_time()
    for text in (
        "e" * 10**6,
        "e-" * 10**6,
        "token" + " " * 10**6,
        ("MIIE" * 16 + "\n") * 15_000,
        ("QUFB" * 16 + "\n") * 15_000,
    ):
        assert find_validated_secrets(text) == []
    assert time.process_time() - start_time < 10


def test_scans_and_redacts_edge_case_documents(spark):
    long_text = generate_text(2, 100_000)
    extra_rows = [
        (20, f"{long_text} token = '{'a' * 30}' and {SIGNED_JWT}"),
        (None, "apikey:123456"),
        (None, "apikey:123456"),
    ]
    docs_df = create_edge_case_documents_df(spark, extra_rows)
    findings = [
        (row.doc_id, [span.kind for span in row.secrets])
        for row in scan_secrets(docs_df).collect()
        if row.secrets
    ]
    assert_same_rows(
        findings,
        [
            (20, ["assign", "hex", "signed_token"]),
            (None, ["assign"]),
            (None, ["assign"]),
        ],
    )
    redacted_df = redact_secrets(docs_df, "[X]")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (20, f"{long_text} token = '[X]' and [X]"),
        (None, "apikey:[X]"),
        (None, "apikey:[X]"),
    ]
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text"), EDGE_CASE_TEXTS + expected
    )


def test_empty_table(spark):
    assert scan_secrets(redact_secrets(create_documents_df(spark, []))).isEmpty()


def test_findings_list_all_spans_and_hash_only_pattern_matches(spark, tmp_path):
    create_documents_df(spark, [(1, f"token={SIGNED_JWT}"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_span = f"assign:0:{6 + len(SIGNED_JWT)}"
    end = 6 + len(SIGNED_JWT)
    expected = [
        (
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_span.encode()).hexdigest(),
            f"{pattern_span},signed_token:6:{end}",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(secret_findings(spark, str(tmp_path)).collect(), expected)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, f"😀 db_Passwd': 'AKIA{'X' * 16}' {'0' * 23}apikey=ghijkl")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:5:35,access:15:35,hex:37:61,assign:60:73"
    expected = [(1, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert_same_rows(secret_findings(spark, str(tmp_path)).collect(), expected)
    assert collect_sorted_rows(redact_secrets(docs_df, "[X]"), "text") == [
        ("😀 db_Passwd': '[X]' [X]pikey=[X]",)
    ]


def test_sample_counts_match_sql(spark, sample_warehouse):
    assert_matches_corpus_sql(
        secret_findings(spark, sample_warehouse), SECRET_COUNTS_SQL, sample_warehouse
    )
