"""All credentials in this module are fake test data."""

import base64
import bz2
import gzip
import io
import json
import lzma
import random
import re
import textwrap
import tracemalloc
import zipfile
import zlib
from urllib.parse import quote, unquote_to_bytes

import pytest

from railgauge.llm import queries, secret_scan
from tests.llm.support import collect_by_doc_id, column, documents, sha256

SECRET = b"password=made-up-value"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def scan_findings(text: str, **options) -> list[tuple]:
    findings = secret_scan.scan_text(text, **options)
    return [
        (
            finding["kind"],
            text[finding["start"] : finding["end"]],
            list(finding["layers"]),
        )
        for finding in findings
    ]


ENCODED_SECRETS = [
    (quote(SECRET), ["url"]),
    (quote(quote(quote(SECRET))), ["url"] * 3),
    ("".join(f"\\u{byte:04x}" for byte in SECRET), ["unicode"]),
    ("&#112;assword&#x3d;made-up-valu\\x65", ["unicode"]),
    (b64(SECRET), ["base64"]),
    (b64(gzip.compress(b"x " * 50 + SECRET)), ["base64", "gzip"]),
    (
        b64(bz2.compress(lzma.compress(b64(b"x " * 50 + SECRET).encode()))),
        ["base64", "bzip2", "xz", "base64"],
    ),
    (quote(zlib.compress(b"x " * 50 + SECRET)), ["url", "zlib"]),
]


def test_decodes_nested_encodings_and_maps_spans_to_source_offsets(spark):
    texts = [f"😀 é {encoded} end" for encoded, _ in ENCODED_SECRETS]
    for (encoded, layers), findings in zip(
        ENCODED_SECRETS,
        column(secret_scan.find_secrets(documents(spark, texts)), "secrets"),
    ):
        assert findings == [("assign", 4, 4 + len(encoded), layers)]


@pytest.mark.parametrize("glued", ["", "a", "id_", "v1/key"])
def test_base64_span_covers_only_the_encoded_secret(glued):
    secret = b"token=abcdef"
    assert scan_findings(glued + b64(b"text, " * 3 + secret + b" and more")) == [
        ("assign", b64(secret), ["base64"])
    ]


def test_decodes_line_wrapped_and_deeply_nested_base64():
    assert [
        kind
        for kind, _, _ in scan_findings(
            base64.encodebytes(b"x " * 24 + SECRET).decode()
        )
    ] == ["assign"]
    nested = SECRET
    for _ in range(15):
        nested = base64.b64encode(nested)
    assert scan_findings(nested.decode()) == [
        ("assign", nested.decode(), ["base64"] * 15)
    ]


def test_unescapes_nested_json_strings_one_level_at_a_time():
    text = json.dumps(
        {"body": json.dumps({"config": json.dumps({"password": "made-up-value"})})}
    )
    assert scan_findings(text) == [
        ("assign", r"password\\\": \\\"made-up-value", ["string"] * 2)
    ]
    wrapped = json.dumps(base64.encodebytes(b"x " * 24 + SECRET).decode())
    assert [layers for _, _, layers in scan_findings(wrapped)] == [["string", "base64"]]


def test_detects_url_encoded_secret_after_path_backslash():
    assert scan_findings(r"C:\token%3Dmade-up-value") == [
        ("assign", "token%3Dmade-up-value", ["url"])
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_decodes_utf16_in_either_byte_order(spark, encoding):
    encoded = SECRET.decode().encode(encoding)
    findings = column(
        secret_scan.find_secrets(
            documents(spark, [encoded.decode("latin-1"), b64(encoded)])
        ),
        "secrets",
    )
    start = encoded.index(b"p")
    assert findings[0] == [("assign", start, start + 2 * len(SECRET) - 1, ["utf16"])]
    assert [span.layers for span in findings[1]] == [["base64", "utf16"]]


def test_scans_each_zip_member_even_if_archive_is_truncated():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in (
            ("a.env", SECRET),
            ("notes.txt", b"nothing"),
            ("b.env", SECRET),
        ):
            archive.writestr(name, b"x " * 50 + content)
    zip_bytes = buffer.getvalue()
    assert [layers for _, _, layers in scan_findings(b64(zip_bytes))] == [
        ["base64", "zip"]
    ] * 2
    counts = [
        len(scan_findings(b64(zip_bytes[:length])))
        for length in range(zip_bytes.index(b"PK\x01\x02") + 1)
    ]
    assert counts == sorted(counts) and counts[-1] == 2


def test_reports_plaintext_secret_and_each_encoded_copy_once():
    text = f"a%20b {SECRET.decode()} {b64(SECRET)} {b64(SECRET)}"
    assert [layers for _, _, layers in scan_findings(text)] == [
        [],
        ["base64"],
        ["base64"],
    ]


def test_stops_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer):
        yield "mirror", layer.text[::-1], layer.starts, layer.ends

    monkeypatch.setattr(secret_scan, "_unescape", reverse_layer)
    assert [layers for _, _, layers in scan_findings(SECRET.decode()[::-1])] == [
        ["mirror"]
    ]


def test_reports_decompression_bomb_and_adjacent_secrets():
    bomb = b64(gzip.compress(bytes(5_000_000)))
    findings = scan_findings(
        f"{bomb} {b64(b64(SECRET).encode())}", decode_budget=100_000
    )
    assert findings == [
        ("unscanned", bomb, ["base64", "gzip"]),
        ("assign", b64(b64(SECRET).encode()), ["base64"] * 2),
    ]


def zipped(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("log.txt", content)
    return buffer.getvalue()


def test_fully_scans_stream_larger_than_budget():
    text = b64(
        gzip.compress(
            b"AKIA" + b"Z" * 16 + b" a line of a log\n" * 2_200_000 + SECRET, mtime=0
        )
    )
    assert scan_findings(text) == [
        (kind, text, ["base64", "gzip"]) for kind in ("assign", "access")
    ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zipped]
)
@pytest.mark.parametrize(
    "inner", [SECRET, base64.b64encode(zlib.compress(b"x " * 50 + SECRET))]
)
def test_detects_secret_across_chunk_boundaries(compress, inner):
    for offset in range(0, 4_000, 19):
        text = b64(compress(b" " * offset + inner + b" " * (12_000 - offset)))
        assert [
            kind
            for kind, _, _ in scan_findings(
                text, decode_budget=16_000, memory_budget=16_000
            )
        ][:1] == ["assign"]


def test_scans_decompressed_prefix_of_decompression_bomb():
    bomb = b64(gzip.compress(SECRET + bytes(5_000_000), mtime=0))
    assert [kind for kind, _, _ in scan_findings(bomb, decode_budget=100_000)] == [
        "assign",
        "unscanned",
    ]


@pytest.mark.parametrize("levels, budget", [(3, 100_000), (6, 1_000_000)])
def test_decodes_mixed_escapes_in_long_text(levels, budget):
    secret = (
        "password"
        + "\\" * (2**levels - 1)
        + '"%'
        + "25" * (levels - 1)
        + "3Dmade-up-value"
    )
    findings = scan_findings(
        "some words " * 10_000 + secret, decode_budget=budget, memory_budget=budget
    )
    assert [(kind, span) for kind, span, _ in findings] == [("assign", secret)]


def test_plaintext_spans_match_reference_regexes_on_random_and_long_texts(spark):
    rng = random.Random(5)
    fragments = [
        *" :=\"'é😀\n",
        "Token",
        "ſecret",
        "api_KEY",
        "to\u212aen",
        "AKIA",
        "0A1B2C3D",
        "abcdef012345",
        "%3d",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_000)]
    texts += [
        "f" * 300_000,
        "%" + "25" * 20_000,
        "token=abcdef " * 20_000,
        "\\" * 100_000,
        "a\0" * 100_000,
    ]
    for text, spans in zip(
        texts, column(secret_scan.find_secrets(documents(spark, texts)), "secrets")
    ):
        assert [
            span[:3]
            for span in spans
            if span.kind in REFERENCE_RULES and not span.layers
        ] == reference_spans(text)


def scan_kinds(text: str, **options) -> list[str]:
    return [kind for kind, _, _ in scan_findings(text, **options)]


def test_scans_xz_stream_declaring_huge_dictionary():
    stream = bytearray(lzma.compress(b"x " * 50 + SECRET))
    # Patch the block header to declare a 1 GB dictionary, then recompute its checksum.
    stream[16] = 36
    stream[20:24] = zlib.crc32(stream[12:20]).to_bytes(4, "little")
    assert scan_findings(b64(stream)) == [("assign", b64(stream), ["base64", "xz"])]


@pytest.mark.parametrize("width", [8, 33, 60, 64, 70, 72, 76])
@pytest.mark.parametrize(
    ("key", "indent"), [("", ""), ("    ", "    "), ("k: ", " "), ("> ", "> ")]
)
def test_joins_wrapped_base64_at_any_width_and_offset(width, key, indent):
    for offset in range(60):
        encoded = b64(b"." * offset + b"AKIA" + b"Z" * 16 + b"." * 150)
        text = textwrap.fill(
            encoded, width + len(indent), initial_indent=key, subsequent_indent=indent
        )
        assert scan_kinds(f"data: |\n{text}\nnext: line") == ["access"]


def test_detects_secret_in_wrapped_base64_after_longer_line():
    for offset in range(100):
        wrapped = textwrap.fill(
            b64(b"." * offset + b"AKIA" + b"Z" * 16 + b"." * 150), 40
        )
        assert scan_kinds(f"{'Q' * 90}\n{wrapped}") == ["access"]


def test_detects_jwt_with_long_header_and_scans_bare_headers_in_linear_time():
    parts = ({"x5c": "Q" * 5_000}, {"sub": "made-up"})
    token = (
        ".".join(
            base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
            for part in parts
        )
        + ".zz"
    )
    assert scan_findings(f"see {token} and " + "eyJ-" * 100_000) == [("jwt", token, [])]


@pytest.mark.parametrize("filler", [50, 30_000])
def test_corrupt_stream_is_partially_scanned_and_flagged(filler):
    compressed = gzip.compress(b"x " * filler + b"token=abcdef", mtime=0)
    for corrupted in (
        compressed[:-8] + bytes([compressed[-8] ^ 1]) + compressed[-7:],
        compressed[:-8] + b"other text here",
    ):
        assert scan_kinds(b64(corrupted)) == ["assign", "unscanned"]
    for compress in (bz2.compress, lzma.compress):
        assert scan_kinds(
            b64(compress(b"x " * filler + SECRET)[:-4] + b"other text here")
        ) == ["assign", "unscanned"]


def test_random_bytes_are_not_flagged_as_corrupt_streams():
    assert "unscanned" not in scan_kinds(b64(random.Random(9).randbytes(300_000)))


def test_decompression_bomb_can_be_fully_scanned_in_bounded_memory():
    bomb = b64(bz2.compress(bytes(40_000_000) + SECRET))
    assert (scan_kinds(bomb, decode_budget=100_000), scan_kinds(bomb)) == (
        ["unscanned"],
        ["assign"],
    )
    tracemalloc.start()
    kinds = scan_kinds(bomb, decode_budget=None, memory_budget=3_000_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kinds == ["assign"] and peak_bytes < 5_000_000


def reference_secret_kinds(data: bytes) -> set[str]:
    """Return the secret kinds found in `data` or by recursively decoding it as a whole."""
    kinds = {kind for kind, _, _ in reference_spans(data.decode("latin-1"))}
    decoders = (
        gzip.decompress,
        zlib.decompress,
        bz2.decompress,
        lzma.decompress,
        unquote_to_bytes,
    )
    for decode in (
        *decoders,
        lambda value: base64.b64decode(value.replace(b"\n", b""), validate=True),
    ):
        try:
            decoded = decode(data)
        except (ValueError, OSError, EOFError, zlib.error, lzma.LZMAError):
            continue
        kinds |= reference_secret_kinds(decoded) if decoded != data else set()
    return kinds


def test_random_nested_encodings_match_reference_decoder():
    rng = random.Random(10)
    secrets = [b"nothing here", SECRET, b"AKIA" + b"Q" * 16, b"0f" * 12]
    text_encoders = [
        base64.b64encode,
        base64.encodebytes,
        lambda data: quote(data, safe="").encode(),
    ]
    for _ in range(150):
        data = b", ".join(rng.choices(secrets, k=2) * 3)
        for _ in range(rng.randint(1, 3)):
            data = rng.choice(
                [
                    bytes,
                    bytes,
                    gzip.compress,
                    zlib.compress,
                    bz2.compress,
                    lzma.compress,
                ]
            )(data)
            data = rng.choice(text_encoders)(data)
        assert set(scan_kinds(data.decode())) - {"unscanned"} == reference_secret_kinds(
            data
        )


def test_detects_url_passwords_prefixed_tokens_and_private_keys():
    text = "db://me:madeup@host ghp_" + "Z" * 36
    text += " -----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----"
    assert [kind for kind, _, _ in scan_findings(text)] == [
        "url_password",
        "prefixed_token",
        "private_key",
    ]


def test_leaked_secrets_query_reports_plaintext_spans(spark, data_dir, sample_texts):
    result = collect_by_doc_id(queries.leaked_secrets(spark, data_dir))
    assert result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[doc_id][1:5] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(result[doc_id].spans.split(","))
