"""Test structural validation of secrets. All keys and tokens are built from fixed bytes; none is a real credential."""

import base64
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df
from tests.support import to_pandas
from tillguard.llm.key_formats import OPENSSH_MAGIC, PKCS_OID_PREFIX, private_key_kind
from tillguard.llm.secret_scans import redact_secrets, scan_secrets


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem(
    data: bytes, label: str = "PRIVATE KEY", headers: str = "", trailer: str = ""
) -> str:
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}{trailer}-----END {label}-----"


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_length)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


STRING_LITERAL_SEPARATOR = '\\n" +\n    "'
P = 3**200
Q = 5**140
FILLER = bytes(range(100, 132))
KEYS = {
    "rsa_key": encode_der(
        0x30, integers(0, P * Q, 65537, 7**200, P, Q, 11**90, 13**80, 17**70)
    ),
    "dsa_key": encode_der(0x30, integers(0, 6 * Q + 1, Q, 2, P, 9)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, FILLER),
        encode_der(0xA0, encode_der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(4, encode_der(4, FILLER)),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, PKCS_OID_PREFIX + b"\x05\x0d")),
        encode_der(4, FILLER * 2),
    ),
    "openssh_key": OPENSSH_MAGIC
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(FILLER, FILLER * 2),
    "pgp_key": b"\xc5\x41\x04" + FILLER * 2 + b"\xb4\x02me",
}


@pytest.mark.parametrize("kind", KEYS)
def test_recognizes_complete_key_and_rejects_truncated_key(kind):
    assert private_key_kind(KEYS[kind]) == kind
    assert private_key_kind(KEYS[kind][:-1]) is None


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=6))
def test_corrupted_keys_never_raise(key, offset, random_bytes):
    assert private_key_kind(
        key[:offset] + random_bytes + key[offset + len(random_bytes) :]
    ) in {*KEYS, None}
    assert private_key_kind(random_bytes) in {"pgp_key", None}


def test_reports_code_point_spans_for_all_encodings_without_false_positives(spark):
    rsa = KEYS["rsa_key"]
    rsa_base64 = base64.encodebytes(rsa).decode().strip()
    cases = {
        **{encode_pem(key): kind for kind, key in KEYS.items()},
        encode_pem(
            KEYS["pgp_key"], "PGP PRIVATE KEY BLOCK", "Version: made-up\n\n", "=AAAA\n"
        ): "pgp_key",
        encode_pem(rsa).replace("\n", "\\n"): "rsa_key",
        base64.b64encode(encode_pem(rsa).encode()).decode(): "rsa_key",
        base64.urlsafe_b64encode(KEYS["pkcs8_key"]).decode(): "pkcs8_key",
        KEYS["ec_key"].hex().upper(): "ec_key",
        **{
            encode_pem(rsa).replace("\n", separator): "rsa_key"
            for separator in ("\n// ", "\n//", "\n * ", STRING_LITERAL_SEPARATOR)
        },
        **{
            rsa_base64.replace("\n", separator): "rsa_key"
            for separator in ("\n", "\r\n  # ", "\n// ", STRING_LITERAL_SEPARATOR)
        },
        f"0x{rsa.hex().upper()}": "rsa_key",
        base64.b64encode(
            encode_der(0x30, integers(1), encode_der(4, FILLER[:20]))
        ).decode(): "ec_key",
        make_jwt({"alg": "HS256"}, 32): "signed_token",
        encode_pem(encode_der(0x30, integers(P * Q, 65537)), "RSA PUBLIC KEY"): None,
        encode_pem(rsa.replace(integers(P), integers(P + 2))): None,
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----": None,
        base64.b64encode(FILLER * 30_000).decode(): None,
        make_jwt({"alg": "RS256"}, 32): None,
        make_jwt({"alg": ["none"]}, 32): None,
    }
    scanned = to_pandas(
        scan_secrets(
            make_documents_df(spark, (f"é😀 {secret} end" for secret in cases))
        ),
        "doc_id",
    )
    for (secret, kind), spans in zip(cases.items(), scanned.spans, strict=True):
        validated_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "hex"
        ]
        assert validated_spans == (
            [(kind, 3, 3 + len(secret))] if kind else []
        ), secret[:200]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    texts = [
        f"😀 token = '{'0f' * 20}' and {encode_pem(KEYS['ec_key'])}.",
        "nothing",
        "",
        None,
    ]
    redacted = to_pandas(redact_secrets(make_documents_df(spark, texts), "#"), "doc_id")
    assert redacted.text.tolist() == ["😀 token = '#' and #.", *texts[1:]]
    assert redact_secrets(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("line_break", ["\n", "\\n"])
def test_redacts_key_with_missing_pem_footer(spark, line_break):
    truncated_pem = (
        encode_pem(KEYS["rsa_key"])
        .replace("-----END PRIVATE KEY-----", "and so on")
        .replace("\n", line_break)
    )
    expected = line_break.join(["-----BEGIN PRIVATE KEY-----", "#", "and so on"])
    assert (
        redact_secrets(make_documents_df(spark, [truncated_pem]), "#").first().text
        == expected
    )
