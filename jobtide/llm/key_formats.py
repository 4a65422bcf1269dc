"""Detect private keys and signed tokens by parsing their structure."""

import base64
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

# Hex patterns for the DER field tags of each key: PKCS #1, OpenSSL's DSA format, SEC 1 and PKCS #8.
_DER_LAYOUTS = {
    "rsa_private_key": "(02){9}(30)?",
    "dsa_private_key": "(02){6}",
    "ec_private_key": "0204(a0)?(a1)?",
    "pkcs8_private_key": "023004(a0)?(81|a1)?",
    "encrypted_private_key": "3004",
}
_SEQUENCE = 0x30
_OBJECT_ID = 0x06
_CONSTRUCTED = 0x20
_MIN_SECRET_BYTES = 20

# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 arcs.
_ENCRYPTION_ARCS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Every key starts with the OpenSSH magic bytes, or with a DER sequence whose first field is a
# version or another sequence.
_KEY_START = re.compile(
    rb"(?s)(?=\x30(?:[\x16-\x7f]|\x81.|\x82..|\x83...|\x84....)(?:\x02\x01|\x30)|%b)"
    % _OPENSSH_MAGIC
)

# JSON Web Signature sizes in bytes, by algorithm.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025, 64)
    ),
}


class KeyInfo(NamedTuple):
    """A private key's type and size in bytes."""

    kind: str
    size: int


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    text = text[:-1] if len(text) % 4 == 1 else text
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def parse_leading_key(data: bytes | memoryview) -> KeyInfo | None:
    """Parse the private key at the start of ``data``; return None on any invalid length or field."""
    data = memoryview(data)
    parse = (
        _parse_openssh_key
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC
        else _parse_der_key
    )
    try:
        return parse(data)
    except (IndexError, ValueError):
        return None


def find_private_keys(data: bytes) -> Iterator[tuple[int, KeyInfo]]:
    """Yield the start offset and key info of every private key found anywhere in ``data``."""
    prev_key_end = 0
    for start in (match.start() for match in _KEY_START.finditer(data)):
        if start >= prev_key_end and (
            key := parse_leading_key(memoryview(data)[start:])
        ):
            prev_key_end = start + key.size
            yield start, key


def is_signed_token(token: str) -> bool:
    """Return whether a JWT's JSON header names a known algorithm matching its signature size."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False


def _read_bytes(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(data):
        raise ValueError("A length points beyond its container.")
    return data[:size], data[size:]


def _read_der_element(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Return the first DER element's tag and content, and the remaining bytes."""
    tag, size, rest = data[0], data[1], data[2:]
    if size >= 0x80:
        length_bytes, rest = _read_bytes(rest, size - 0x80)
        if (size := int.from_bytes(length_bytes)) < 0x80:
            raise ValueError("A length is not in its shortest form.")
    return tag, *_read_bytes(rest, size)


def _iter_der_fields(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    while data:
        tag, content, data = _read_der_element(data)
        yield tag, content


def _parse_der_key(data: memoryview) -> KeyInfo | None:
    if data[0] != _SEQUENCE:
        return None
    _, content, rest = _read_der_element(data)
    fields = list(_iter_der_fields(content))
    tags = bytes(tag for tag, _ in fields).hex()
    kind = next(
        (kind for kind, layout in _DER_LAYOUTS.items() if re.fullmatch(layout, tags)),
        None,
    )
    if kind is None or not _is_plausible(kind, [content for _, content in fields]):
        return None
    while fields:
        tag, content = fields.pop()
        if tag & _CONSTRUCTED:
            fields.extend(_iter_der_fields(content))
    return KeyInfo(kind, len(data) - len(rest))


def _is_plausible(kind: str, fields: list[memoryview]) -> bool:
    if max(map(len, fields)) < _MIN_SECRET_BYTES:
        return False
    if kind == "encrypted_private_key":
        tag, algorithm, _ = _read_der_element(fields[0])
        return tag == _OBJECT_ID and bytes(algorithm).startswith(_ENCRYPTION_ARCS)
    if kind == "pkcs8_private_key":
        tag, _, trailing_bytes = _read_der_element(fields[2])
        if (
            fields[1][0] != _OBJECT_ID
            or trailing_bytes
            or (tag == _SEQUENCE and not _is_rsa_or_ec_key(fields[2]))
        ):
            return False
    return fields[0] in (b"\0", b"\1")


def _is_rsa_or_ec_key(inner_key: memoryview) -> bool:
    """Return whether the sequence inside a PKCS #8 envelope has the fields of an RSA or EC key."""
    tags = bytes(
        tag for tag, _ in _iter_der_fields(_read_der_element(inner_key)[1])
    ).hex()
    return any(
        re.fullmatch(_DER_LAYOUTS[f"{name}_private_key"], tags)
        for name in ("rsa", "ec")
    )


def _parse_openssh_key(data: memoryview) -> KeyInfo | None:
    """Parse the cipher, KDF, KDF options, key count (must be 1), public key and private section."""

    def read_string(rest: memoryview) -> tuple[memoryview, memoryview]:
        length_bytes, rest = _read_bytes(rest, 4)
        return _read_bytes(rest, int.from_bytes(length_bytes))

    cipher, rest = read_string(data[len(_OPENSSH_MAGIC) :])
    key_count_bytes, rest = _read_bytes(read_string(read_string(rest)[1])[1], 4)
    public_key, rest = read_string(rest)
    private_section, rest = read_string(rest)
    key_type, _ = read_string(public_key)
    # An unencrypted private section starts with two identical check integers.
    is_intact = len(private_section) % 8 == 0 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    if (
        int.from_bytes(key_count_bytes) == 1
        and key_type
        and private_section
        and is_intact
    ):
        return KeyInfo("openssh_private_key", len(data) - len(rest))
    return None
