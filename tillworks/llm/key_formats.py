"""Detect private keys and signed tokens from the structure of their decoded bytes."""

from __future__ import annotations

import base64
import binascii
import json
import re

# ASN.1 tags.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_DEPTH = 16
OPENSSH_MAGIC = b"openssh-key-v1\0"
KEY_PREFIXES = (bytes([SEQUENCE]), OPENSSH_MAGIC)
URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# (tag, content); the content of a constructed element is a list of elements.
DerElement = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. A trailing character that cannot form a byte is ignored."""
    text = text.rstrip("=").translate(URL_SAFE_TO_STANDARD)
    try:
        return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")
    except binascii.Error:
        return b""


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return (key type, length in bytes) if `data` starts with a private key, otherwise None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh_key", _parse_openssh_length(data)
        (tag, fields), end = _parse_der_element(data, 0, len(data), 0)
    except ValueError:
        return None
    key_type = _classify_key(fields) if tag == SEQUENCE else None
    return (key_type, end) if key_type else None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that a JSON Web Signature header specifies an algorithm and the signature length is plausible for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return False
    length = len(decode_base64(signature))
    hmac_match = re.fullmatch("HS(256|384|512)", algorithm)
    return 8 * length == int(hmac_match[1]) if hmac_match else length >= 32


def _parse_der_element(
    data: bytes, start: int, limit: int, depth: int
) -> tuple[DerElement, int]:
    """Return the DER element at `start` and its end offset. Nested elements must fill their parent exactly."""
    if limit - start < 2 or depth > MAX_DEPTH or data[start + 1] == 0x80:
        raise ValueError("not DER")
    tag = data[start]
    length = data[start + 1]
    start = start + 2
    if length > 0x80:
        length, start = (
            int.from_bytes(data[start : start + length - 0x80]),
            start + length - 0x80,
        )
    end = start + length
    if end > limit:
        raise ValueError("an element is longer than its parent")
    if not tag & CONSTRUCTED:
        return (tag, data[start:end]), end
    children = []
    while start < end:
        child, start = _parse_der_element(data, start, end, depth + 1)
        children.append(child)
    return (tag, children), end


def _classify_key(fields: list[DerElement]) -> str | None:
    """Identify the key type by its layout: RFC 8017 (RSA), RFC 5915 (EC), RFC 5958 (PKCS #8) or OpenSSL DSA."""
    tags = [tag for tag, _ in fields]

    def has_algorithm_oid(index: int) -> bool:
        return [tag for tag, _ in fields[index][1][:1]] == [OBJECT_ID]

    if tags == [SEQUENCE, OCTETS]:
        # A digest has the same top-level structure, but its algorithm has no parameter sequence.
        return (
            "encrypted_key"
            if [tag for tag, _ in fields[0][1]] == [OBJECT_ID, SEQUENCE]
            else None
        )
    if fields[:1] not in ([(INTEGER, b"\0")], [(INTEGER, b"\1")]):
        return None
    if tags[:9] == [INTEGER] * 9:
        return "rsa_key"
    if tags == [INTEGER] * 6:
        return "dsa_key"
    if tags[1:3] == [SEQUENCE, OCTETS] and has_algorithm_oid(1):
        return "pkcs8_key"
    if (
        tags[1:2] == [OCTETS]
        and len(fields[1][1]) >= 20
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key"
    return None


def _parse_openssh_length(data: bytes) -> int:
    """Return the key's length by skipping its length-prefixed cipher, KDF, options, public keys and private section."""

    def skip_strings(start: int, count: int) -> int:
        for _ in range(count):
            start += 4 + int.from_bytes(data[start : start + 4])
            if start > len(data):
                raise ValueError("a field is longer than the key")
        return start

    start = skip_strings(len(OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[start : start + 4])
    if not num_keys:
        raise ValueError("no key")
    return skip_strings(start + 4, num_keys + 1)
