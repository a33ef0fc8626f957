"""Detect private keys and signed tokens using only the structure of their decoded bytes."""

import base64
import json

# DER tags and the object identifier (OID) prefix of the PKCS standards.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")

OPENSSH_MAGIC = b"openssh-key-v1\0"
PGP_SECRET_KEY = 5

# Valid byte lengths of an elliptic curve private scalar. The smallest key is the shortest scalar plus 7 framing bytes.
EC_SCALAR_LENGTHS = range(20, 67)
MIN_KEY_BYTES = EC_SCALAR_LENGTHS.start + 7

# Valid signature lengths in bytes for each signing algorithm in RFC 7518 and RFC 8037.
RSA_LENGTHS = (128, 256, 384, 512, 1024)
SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "RS256": RSA_LENGTHS,
    "RS384": RSA_LENGTHS,
    "RS512": RSA_LENGTHS,
    "PS256": RSA_LENGTHS,
    "PS384": RSA_LENGTHS,
    "PS512": RSA_LENGTHS,
}


class _ByteReader:
    """Sequential byte reader that raises ValueError on reads past the end of the buffer."""

    def __init__(self, data: bytes):
        self.rest = memoryview(data)

    def take(self, length: int) -> memoryview:
        if length > len(self.rest):
            raise ValueError("a field is longer than what holds it")
        chunk, self.rest = self.rest[:length], self.rest[length:]
        return chunk

    def number(self, length: int) -> int:
        return int.from_bytes(self.take(length))


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def private_key_kind(data: bytes) -> str | None:
    """Return the private key type, or None for anything else, including public keys and certificates."""
    if len(data) < MIN_KEY_BYTES:
        return None
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_key(_ByteReader(data.removeprefix(OPENSSH_MAGIC)))
        return (
            _detect_der_key(data)
            if data.startswith(bytes([SEQUENCE]))
            else _detect_pgp_key(_ByteReader(data))
        )
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Check that a three-part token has a JSON header, a payload and a signature of the right length for its ``alg``."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return bool(payload) and len(signature) in SIGNATURE_LENGTHS.get(algorithm, ())


def _parse_der_fields(data: bytes) -> list[tuple[int, memoryview]]:
    reader, fields = _ByteReader(data), []
    while reader.rest:
        tag, length = reader.number(1), reader.number(1)
        fields.append(
            (
                tag,
                reader.take(reader.number(length - 0x80) if length > 0x80 else length),
            )
        )
    return fields


def _detect_der_key(data: bytes) -> str | None:
    [(_, body)] = _parse_der_fields(data)
    tags, values = zip(*_parse_der_fields(body))
    integers = [
        int.from_bytes(value) for tag, value in zip(tags, values) if tag == INTEGER
    ]
    if (
        tags == (INTEGER,) * 9
        and integers[0] == 0
        and integers[1] == integers[4] * integers[5]
    ):
        return "rsa_key"
    if (
        tags == (INTEGER,) * 6
        and integers[0] == 0
        and integers[2]
        and integers[1] % integers[2] == 1
    ):
        return "dsa_key"
    if (
        tags[:2] == (INTEGER, OCTET_STRING)
        and integers[0] == 1
        and len(values[1]) in EC_SCALAR_LENGTHS
    ):
        return "ec_key"
    if tags[:3] == (INTEGER, SEQUENCE, OCTET_STRING) and integers[0] <= 1:
        (tag, _), *_ = _parse_der_fields(values[1])
        return (
            "pkcs8_key"
            if tag == OBJECT_ID and len(_parse_der_fields(values[2])) == 1
            else None
        )
    if tags == (SEQUENCE, OCTET_STRING):
        (tag, scheme), *_ = _parse_der_fields(values[0])
        return (
            "encrypted_key"
            if tag == OBJECT_ID and bytes(scheme).startswith(PKCS_OID_PREFIX)
            else None
        )
    return None


def _detect_openssh_key(reader: _ByteReader) -> str | None:
    """Skip the cipher, KDF name, KDF options and public keys, then validate the length of the private section."""
    for _ in range(3):
        reader.take(reader.number(4))
    for _ in range(reader.number(4)):
        reader.take(reader.number(4))
    private_section = reader.take(reader.number(4))
    return "openssh_key" if private_section and len(private_section) % 8 == 0 else None


def _detect_pgp_key(reader: _ByteReader) -> str | None:
    """Validate RFC 9580 packet lengths and check that the first packet is a secret key with a supported version."""
    packets = []
    while reader.rest:
        header = reader.number(1)
        if header < 0x80:
            return None
        if header < 0xC0:
            tag = header >> 2 & 0x0F
            length = reader.number(1 << (header & 3))
        else:
            tag, length = header & 0x3F, reader.number(1)
            if length == 255:
                length = reader.number(4)
            elif length >= 192:
                length = ((length - 192) << 8) + reader.number(1) + 192
        packets.append((tag, bytes(reader.take(length)[:1])))
    return (
        "pgp_key"
        if packets
        and packets[0] in {(PGP_SECRET_KEY, bytes([version])) for version in (4, 5, 6)}
        else None
    )
