"""Secret scanning tests. All keys, tokens and passwords are synthetic, mostly from random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

from jobtide.llm import jobs
from jobtide.llm.key_formats import parse_leading_key
from jobtide.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    make_document_rows,
    sample_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes((len(content).bit_length() + 7) // 8)
    length_field = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length_field + content


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, headers=""):
    body = textwrap.fill(encode_base64(data), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
EC = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8 = encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA))
ENCRYPTED = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(96)),
)
PUBLIC = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(140)))
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(
        encode_length_prefixed(b"ssh-ed25519", random_bytes(32)),
        b"same" * 2 + random_bytes(128),
    )
)


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text)
            if len(m[2]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *" =:\"'\n🦜é",
        "token",
        "API_KEY",
        "ſecret",
        "to\u212aen",
        "AKIA",
        "ABCDEF7",
        "0123abcd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, [1] * 8 + [3] * 7, k=60)) for _ in range(400)
    ]
    rows = (
        sample_rows()
        + make_edge_case_rows()
        + make_document_rows([*random_texts, "token=token: 123456789012"], 30_000)
    )
    expected = []
    for row in rows:
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(sum(row[col_index] for row in expected) > 20 for col_index in (1, 2, 3))
    result_df = jobs.scan_for_secrets(spark, write_documents(tmp_path, rows))
    assert result_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_reports_only_structurally_valid_candidates(spark):
    legacy_headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    cases = {
        encode_pem("RSA PRIVATE KEY", RSA): "rsa_private_key",
        encode_pem("PRIVATE KEY", PKCS8).replace("\n", "\\n"): "pkcs8_private_key",
        encode_pem("EC PRIVATE KEY", EC).replace("\n", "\r\n    "): "ec_private_key",
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH): "openssh_private_key",
        encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED): "encrypted_private_key",
        encode_pem(
            "RSA PRIVATE KEY", random_bytes(160), legacy_headers
        ): "encrypted_private_key",
        encode_base64(PKCS8): "pkcs8_private_key",
        textwrap.fill(encode_base64(EC), 64): "ec_private_key",
        EC.hex().upper(): "ec_private_key",
        encode_base64(encode_pem("RSA PRIVATE KEY", RSA).encode()): "rsa_private_key",
        encode_base64(
            encode_base64(
                encode_base64(
                    encode_base64(encode_base64(EC).encode()).encode()
                ).encode()
            ).encode()
        ): "ec_private_key",
        **{
            textwrap.fill(encode_base64(PKCS8), width): "pkcs8_private_key"
            for width in (4, 32, 132)
        },
        textwrap.fill(EC.hex(":"), 45, subsequent_indent="    "): "ec_private_key",
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32): "signed_token",
        make_jwt({"alg": "RS256"}, 256): "signed_token",
        make_jwt({"alg": "HS256"}, 40): None,
        make_jwt({"alg": ["HS256"]}, 32): None,
        make_jwt({"name": "no algorithm"}, 32): None,
        encode_pem("RSA PRIVATE KEY", RSA[:-3]): None,
        encode_pem("PRIVATE KEY", PKCS8.replace(b"\x02\x40", b"\x02\x41", 1)): None,
        encode_pem(
            "PRIVATE KEY", b"put your own key here, please, and keep it safe"
        ): None,
        encode_pem(
            "OPENSSH PRIVATE KEY", OPENSSH.replace(b"samesame", b"sameelse")
        ): None,
        encode_pem("PUBLIC KEY", PUBLIC): None,
        textwrap.fill(encode_base64(random_bytes(300_000)), 76): None,
        random_bytes(200).hex(): None,
    }
    docs_df = documents(
        spark,
        make_document_rows(f"🦜 é\n{candidate}\nand so on" for candidate in cases),
    )
    actual = sorted(collect_tuples(docs_df.select("doc_id", find_secrets("text"))))
    for (candidate, kind), (_, spans) in zip(cases.items(), actual, strict=True):
        validated_spans = [
            tuple(span.values()) for span in spans if span["kind"] not in PATTERN_KINDS
        ]
        assert validated_spans == (
            [(kind, 4, 4 + len(candidate))] if kind else []
        ), candidate[:80]


def test_redacts_embedded_keys_and_scans_blank_pem_block_quickly(spark):
    prefixes = ["key_", "https://host.example/a/bc/", "x"]
    texts = [f"{prefix}{encode_base64(EC)} end" for prefix in prefixes]
    texts.append("-----BEGIN KEY-----" + "\n" * 1_000_000 + "-----END KEY-----")
    start_time = time.monotonic()
    redacted = sorted(
        collect_tuples(redact_secrets(documents(spark, make_document_rows(texts))))
    )
    assert [row[1] for row in redacted] == [
        *(f"{p}[SECRET] end" for p in prefixes),
        texts[-1],
    ]
    assert time.monotonic() - start_time < 60


def test_parser_handles_truncated_and_corrupted_keys():
    rng = random.Random(2)
    for key in (RSA, EC, PKCS8, ENCRYPTED, OPENSSH):
        assert all(parse_leading_key(key[:size]) is None for size in range(len(key)))
        for _ in range(500):
            corrupted = bytearray(key)
            corrupted[rng.randrange(40)] = rng.randrange(256)
            parsed = parse_leading_key(bytes(corrupted))
            assert parsed is None or parsed.size <= len(key)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "clean 🦜": "clean 🦜",
        'é token = "0123456789abcdef0123" ok': 'é [SECRET]" ok',
        f"{encode_pem('EC PRIVATE KEY', EC)} and AKIA{'X' * 16}": "[SECRET] and [SECRET]",
    }
    docs_df = documents(spark, make_document_rows(cases) * 2)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in collect_dicts(redacted_df)],
        [*enumerate(cases.values())] * 2,
    )
