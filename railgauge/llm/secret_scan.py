"""Detect credentials in text, including under nested encodings.

Each text is added to a worklist. Every layer taken from it is scanned, and any decodable content (URL, Unicode and
string escapes, UTF-16, base64, gzip, zlib, bzip2, xz, zip) is queued as a new layer, until no new layers appear.
Each character of a layer maps back to its source span, so findings are reported as offsets into the original text.
Large compressed streams are scanned in overlapping chunks, so they never have to fit in memory. Corrupt streams are
scanned as far as they can be read.
"""

import base64
import bz2
import hashlib
import html
import lzma
import math
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from railgauge.llm.arrays import pack_binary, make_struct_array
from railgauge.llm.texts import Texts, prepare_for_arrow_udf, map_text_blocks

DECODE_BUDGET = 32 * 2**20
MEMORY_BUDGET = 32 * 2**20
UNSCANNED = "unscanned"

# A text gets one extra decode budget per this many characters. By default that exceeds deflate's maximum expansion.
_CHARS_PER_BUDGET_UNIT = 2**15
_DECOMPRESS_CHUNK_BYTES = 2**12
_LARGE_LAYER_CHARS = 2**18
_MAX_CACHED_LAYERS = 200_000


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: matches of ``pattern`` whose capture ``group`` has at least ``fewest_chars`` characters.

    The pattern must be valid in both Python and RE2, so it cannot use lookarounds or backreferences.
    """

    kind: str
    pattern: str
    fewest_chars: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        1,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,32}-----)?",
    ),
    # A bare header also matches and is then discarded, which avoids rescanning the same run from many start positions.
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*|)", 1, 1
    ),
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[opsru]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("bearer", r"\b[Bb]earer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)

_ESCAPE_PATTERN = (
    r"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|quot);"
)
_STRING_ESCAPE_PATTERN = r"""\\["'/\\nrt]"""
_CONTROL_ESCAPES = str.maketrans("nrt", "\n\r\t")
_UTF16_PATTERN = r"(?:[\t-~]\x00){7,}[\t-~]?"
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
# A continuation line may be indented, quoted or commented out.
_LINE_BREAK_PATTERN = r"[ \t]*\r?\n[ \t>#]*"
_BASE64_START_PATTERN = rf"(?:{_BASE64_CHAR}(?:{_LINE_BREAK_PATTERN})?){{16}}"
_LONG_OR_WRAPPED_PATTERN = rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{16}}|{_BASE64_CHAR}++{_LINE_BREAK_PATTERN})"
_BASE64_PATTERN = rf"{_LONG_OR_WRAPPED_PATTERN}{_BASE64_CHAR}++(?:{_LINE_BREAK_PATTERN}{_BASE64_CHAR}++)*+={{0,2}}"
_BASE64_LINE_PATTERN = re.compile(rf"{_BASE64_CHAR}+=*")


class CompressionFormat(NamedTuple):
    """A format's magic bytes and decompressor factory. Output below ``credible_bytes`` may be a false positive."""

    name: str
    signature: str
    decompressor: Callable
    credible_bytes: int = 1
    header_bytes: Callable[[memoryview], int] = lambda data: 0


def _zip_header_bytes(data: memoryview) -> int:
    """Return the local file header size. Deflated members are read from there, without the central directory."""
    return (
        30
        + int.from_bytes(data[26:28], "little")
        + int.from_bytes(data[28:30], "little")
    )


_COMPRESSION_FORMATS = (
    CompressionFormat("gzip", r"\x1f\x8b\x08", lambda: zlib.decompressobj(wbits=31)),
    CompressionFormat(
        "zlib", r"x[\x01^\x9c\xda]", lambda: zlib.decompressobj(), credible_bytes=4_096
    ),
    CompressionFormat("bzip2", r"BZh", lambda: bz2.BZ2Decompressor()),
    # Regardless of the declared dictionary size, only the part filled with content uses memory.
    CompressionFormat(
        "xz", r"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(), credible_bytes=0
    ),
    CompressionFormat(
        "zip",
        r"(?s)PK\x03\x04.{4}\x08\x00",
        lambda: zlib.decompressobj(wbits=-15),
        1,
        _zip_header_bytes,
    ),
)

_FINDINGS_TYPE = "array<struct<kind:string,start:int,end:int,layers:array<string>>>"


@dataclass(frozen=True)
class Layer:
    """A decoded view of part of a text. Character ``i`` maps to ``starts[i]:ends[i]`` in the original text.

    Decoded bytes are stored as Latin-1 characters. ``ancestors`` holds the digests of the enclosing layers.
    ``is_cut`` is true if the layer comes from a non-final chunk of a compressed stream.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()
    ancestors: tuple[bytes, ...] = ()
    in_stream: bool = False
    is_cut: bool = False

    @cached_property
    def digest(self) -> bytes:
        return hashlib.blake2b(
            self.text.encode(errors="surrogatepass"), digest_size=16
        ).digest()

    @property
    def n_bytes(self) -> int:
        return len(self.text) + (
            0 if self.in_stream else self.starts.nbytes + self.ends.nbytes
        )

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def decoded(
        self, encoding: str, text: str, starts: np.ndarray, ends: np.ndarray
    ) -> "Layer":
        if self.in_stream:
            return self.inflated(encoding, text, self.origin(0, 1), False)
        return Layer(
            text,
            starts,
            ends,
            (*self.encodings, encoding),
            (*self.ancestors, self.digest),
        )

    def inflated(
        self, encoding: str, text: str, origin: tuple[int, int], is_cut: bool
    ) -> "Layer":
        """Return a decompressed child layer. Every character maps to the whole stream, so offsets use no memory."""
        starts, ends = (
            np.broadcast_to(np.int32(offset), len(text)) for offset in origin
        )
        encodings = (*self.encodings, encoding)
        ancestors = (*self.ancestors, self.digest)
        return Layer(
            text, starts, ends, encodings, ancestors, True, self.is_cut or is_cut
        )


DecodedLayer = tuple[str, str, np.ndarray, np.ndarray]


def _decode_escapes(layer: Layer, pattern: str) -> Iterator[DecodedLayer]:
    is_char_start = np.ones(len(layer.text), bool)
    encodings = set()

    def decode_match(match: re.Match) -> str:
        escape = match[0]
        is_char_start[match.start() + 1 : match.end()] = False
        if len(escape) == 2:
            encodings.add("string")
            return escape[1].translate(_CONTROL_ESCAPES)
        encodings.add("url" if escape[0] == "%" else "unicode")
        return (
            (html.unescape(escape) or "\ufffd")
            if escape[0] == "&"
            else chr(int(escape.lstrip("%\\xuU"), 16))
        )

    text = re.sub(pattern, decode_match, layer.text)
    if encodings:
        yield "+".join(sorted(encodings)), text, layer.starts[
            is_char_start
        ], layer.ends[np.roll(is_char_start, -1)]


def _unescape(layer: Layer) -> Iterator[DecodedLayer]:
    """Decode one level of escapes across the whole layer, so that a key and its escaped value stay together.

    String escapes are decoded into a separate layer, because a backslash may also be a path separator.
    """
    for pattern in (_ESCAPE_PATTERN, _STRING_ESCAPE_PATTERN):
        yield from _decode_escapes(layer, pattern)


def _find_base64_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each base64 value: a single run, or lines wrapped at any fixed width with a shorter last line.

    A value may also start on a shorter line, after its key, so it is yielded both with and without that line.
    """
    for match in re.finditer(_BASE64_PATTERN, text):
        lines = [
            line.span() for line in _BASE64_LINE_PATTERN.finditer(text, *match.span())
        ]
        widths = [end - start for start, end in lines]
        first = 0
        for last, width in enumerate(widths):
            if (
                last + 1 == len(lines)
                or width < widths[first]
                or widths[last + 1] > width
            ):
                yield lines[first][0], lines[last][1]
                if first == 1:
                    yield lines[0][0], lines[last][1]
                # A short last line may actually be the first line of a value wrapped at a narrower width.
                first = (
                    last
                    if width < widths[first] and widths[last + 1 : last + 2] == [width]
                    else last + 1
                )


def _decode_base64(layer: Layer) -> Iterator[DecodedLayer]:
    """Decode each base64 value at all four alignments, since unrelated text may directly precede it."""
    for start, end in _find_base64_spans(layer.text):
        encoded = np.frombuffer(layer.text[start:end].encode(), np.uint8)
        char_positions = np.flatnonzero(
            (encoded > ord("#")) & (encoded != ord(">")) & (encoded != ord("="))
        )
        for shift in range(4 if len(char_positions) >= 16 else 0):
            aligned = char_positions[
                shift : len(char_positions) - ((len(char_positions) - shift) % 4 == 1)
            ]
            text = base64.urlsafe_b64decode(encoded[aligned].tobytes() + b"==").decode(
                "latin-1"
            )
            source_indices = np.arange(len(text)) * 4 // 3
            starts = layer.starts[start + aligned[source_indices]]
            ends = layer.ends[start + aligned[source_indices + 1]]
            ends[-1] = layer.ends[end - 1]
            yield "base64", text, starts, ends


def _decode_utf16(layer: Layer) -> Iterator[DecodedLayer]:
    """Decode each run of ASCII characters separated by null bytes, which covers UTF-16 in either byte order."""
    for match in re.finditer(_UTF16_PATTERN, layer.text):
        char_slice = slice(*match.span(), 2)
        yield "utf16", layer.text[char_slice], layer.starts[char_slice], layer.ends[
            char_slice
        ]


class _DecompressionStream:
    """Iterate over the decompressed stream at the start of ``data``, recording its ``end`` or ``failed_step``.

    A decompressor discards the output of the step that fails. A second pass therefore replays that step byte by
    byte to recover everything before the corruption.
    """

    def __init__(self, compression: CompressionFormat, data: memoryview):
        self.compression = compression
        self.data = data
        self.end = None
        self.failed_step = math.inf

    def __iter__(self) -> Iterator[bytes]:
        decompressor = self.compression.decompressor()
        offset = self.compression.header_bytes(self.data)
        for step in count():
            read_size = _DECOMPRESS_CHUNK_BYTES if step < self.failed_step else 1
            needs_input = getattr(decompressor, "needs_input", True)
            compressed = self.data[offset : offset + read_size * needs_input]
            try:
                decompressed = decompressor.decompress(compressed, read_size)
            except (zlib.error, lzma.LZMAError, OSError, MemoryError):
                self.failed_step = min(self.failed_step, step)
                return
            yield decompressed
            if decompressor.eof:
                self.end = offset + len(compressed) - len(decompressor.unused_data)
            if decompressor.eof or (
                needs_input and not compressed and not decompressed
            ):
                return
            offset += len(compressed) - len(
                getattr(decompressor, "unconsumed_tail", b"")
            )


def _build_prefilter_pattern(rules: Sequence[SecretRule]) -> str:
    """Build a single RE2 pattern that matches any potential secret or decodable content in plain text."""
    patterns = (
        *(rule.pattern for rule in rules),
        _ESCAPE_PATTERN,
        _STRING_ESCAPE_PATTERN,
        _UTF16_PATTERN,
        _BASE64_START_PATTERN,
    )
    return "|".join(f"(?:{pattern})" for pattern in patterns)


class _ScanState:
    """The findings collected so far for one text, and its remaining decode and memory budgets."""

    def __init__(
        self,
        n_chars: int,
        rules: Sequence[SecretRule],
        decode_budget: int | None,
        memory_budget: int,
    ):
        self.rules = rules
        self.found = {}
        self.seen = set()
        self.decodable = (
            math.inf
            if decode_budget is None
            else decode_budget * (1 + n_chars / _CHARS_PER_BUDGET_UNIT)
        )
        self.inflatable = 16 * self.decodable
        self.free_bytes = 9 * (memory_budget + 16 * n_chars)
        # A nested stream barely compresses further, so it fits in this overlap and lies entirely within one chunk.
        self.overlap = memory_budget // 32 + 2 * n_chars

    def give_up(self, origin: tuple[int, int], encodings: tuple[str, ...]) -> None:
        self.found.setdefault(
            (origin[0], len(self.rules), origin[1], UNSCANNED), encodings
        )

    def admit(self, layer: Layer) -> bool:
        """Return whether to scan a layer. Only new layers are charged against the budgets."""
        if not layer.text:
            return False
        origin = layer.origin(0, len(layer.text))
        if (layer.digest, origin) in self.seen or layer.digest in layer.ancestors:
            return False
        # Cap each layer at half the remaining budget, so a decompression bomb cannot starve other layers.
        if len(layer.text) > self.decodable / 2 or layer.n_bytes > self.free_bytes / 2:
            self.give_up(origin, layer.encodings)
            return False
        if len(self.seen) == _MAX_CACHED_LAYERS:
            # Clearing the cache only causes repeated work; the ancestor check still prevents cycles.
            self.seen.clear()
        self.seen.add((layer.digest, origin))
        self.decodable -= len(layer.text)
        self.free_bytes -= layer.n_bytes
        return True

    def is_inert(self, chunk: str) -> bool:
        """Return whether a chunk is large and one RE2 pass finds nothing in it to report, decode or decompress."""
        pattern = "|".join(
            [
                _build_prefilter_pattern(self.rules),
                *(f"(?:{fmt.signature})" for fmt in _COMPRESSION_FORMATS),
            ]
        )
        return (
            len(chunk) > _LARGE_LAYER_CHARS
            and not pc.match_substring_regex(pa.scalar(chunk), pattern).as_py()
        )

    def search(self, root_layer: Layer) -> Iterator[Layer]:
        """Scan a layer and all layers decoded from it. Yield decompressed chunks for the caller to scan next."""
        self.decodable += 16 * len(root_layer.text)
        worklist = deque(filter(self.admit, [root_layer]))
        while worklist:
            layer = worklist.popleft()
            for rule_index, rule in enumerate(self.rules):
                for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                    if len(match[rule.group]) >= rule.fewest_chars:
                        start, end = layer.origin(*match.span())
                        self.found.setdefault(
                            (start, rule_index, end, rule.kind), layer.encodings
                        )
            for decode in (_unescape, _decode_utf16, _decode_base64):
                worklist.extend(
                    filter(
                        self.admit,
                        (layer.decoded(*decoded) for decoded in decode(layer)),
                    )
                )
            if layer.encodings:
                data = memoryview(layer.text.encode("latin-1", "replace"))
                for compression in _COMPRESSION_FORMATS:
                    for match in re.finditer(compression.signature, layer.text):
                        yield from self.chunks(
                            layer,
                            _DecompressionStream(compression, data[match.start() :]),
                        )
            self.free_bytes += layer.n_bytes

    def chunks(self, layer: Layer, stream: _DecompressionStream) -> Iterator[Layer]:
        """Yield overlapping decompressed chunks of a stream that starts in ``layer``. A first pass finds its end."""
        format_name = stream.compression.name
        max_bytes = self.inflatable / 2
        total_bytes = 0
        for block in stream:
            if (total_bytes := total_bytes + len(block)) > max_bytes:
                break
        self.inflatable -= min(total_bytes, max_bytes)
        start = len(layer.text) - len(stream.data)
        origin = layer.origin(start, start + (stream.end or len(stream.data)))

        buffer, total_bytes = bytearray(), 0
        for block in stream:
            buffer += block
            while len(buffer) > 4 * self.overlap:
                if not self.is_inert(
                    text := buffer[: 4 * self.overlap].decode("latin-1")
                ):
                    yield layer.inflated(format_name, text, origin, is_cut=True)
                del buffer[: 3 * self.overlap]
            if (total_bytes := total_bytes + len(block)) > max_bytes:
                break
        yield layer.inflated(
            format_name, buffer.decode("latin-1"), origin, is_cut=False
        )

        is_corrupt = (
            stream.failed_step < math.inf
            and total_bytes >= stream.compression.credible_bytes
        )
        may_exceed_overlap = (
            layer.is_cut
            and stream.failed_step == math.inf
            and len(stream.data) > self.overlap // 4
        )
        if (
            total_bytes > max_bytes
            or is_corrupt
            or (may_exceed_overlap and not stream.end)
        ):
            self.give_up(origin, (*layer.encodings, format_name))


def scan_text(
    text: str,
    rules: Sequence[SecretRule] = RULES,
    decode_budget: int | None = DECODE_BUDGET,
    memory_budget: int = MEMORY_BUDGET,
) -> list[dict]:
    """Return the findings in a single text and all of its decoded layers. See :func:`find_secrets`."""
    positions = np.arange(len(text) + 1, dtype=np.int32)
    state = _ScanState(len(text), rules, decode_budget, memory_budget)
    search_stack = [state.search(Layer(text, positions[:-1], positions[1:]))]
    while search_stack:
        if chunk := next(search_stack[-1], None):
            search_stack.append(state.search(chunk))
        else:
            search_stack.pop()
    return [
        {"kind": kind, "start": start, "end": end, "layers": layers}
        for (start, _, end, kind), layers in sorted(state.found.items())
    ]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    decode_budget: int | None = DECODE_BUDGET,
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Add a ``secrets`` column with the kind, start, end and layers of each finding in ``text``, without a shuffle.

    Offsets are in code points and the end is exclusive. ``layers`` lists the decoded encodings, outermost first,
    and is empty for a plaintext secret. Findings are sorted by start, then by rule order. Within a layer, findings
    of the same kind are leftmost, non-overlapping matches.

    Decoding continues until no new layers appear. Content that cannot be fully decoded is scanned as far as
    possible, and its span is also reported with the kind ``unscanned``. This applies to:

    * corrupt streams (for zlib, whose signature often occurs by chance, only after 4 KB of output);
    * decompression bombs. A text may decode to ``decode_budget`` characters, plus the same again for every 32,768
      input characters, and eight times that in a compressed stream. Pass ``None`` to scan such rows in full, with
      no increase in memory usage;
    * layers that together hold 16 times the text length plus ``memory_budget`` characters at once, and nested
      streams that may not fit in a single chunk.

    Null and empty texts have no findings. All rows and other columns are preserved, and an existing ``secrets``
    column is replaced.
    """
    prefilter_pattern = _build_prefilter_pattern(rules)
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    def scan_block(texts: Texts) -> pa.StructArray:
        # Prefilter with a single RE2 pass to skip texts with nothing to report or decode.
        binary_texts = pack_binary(texts.offsets, np.frombuffer(texts.data, np.uint8))
        flagged_texts = zip(
            texts, pc.match_substring_regex(binary_texts, prefilter_pattern).to_pylist()
        )
        findings = [
            scan_text(text, rules, decode_budget, memory_budget) if has_match else []
            for text, has_match in flagged_texts
        ]
        return make_struct_array(secrets=pa.array(findings, findings_type))

    return map_text_blocks(
        prepare_for_arrow_udf(docs), scan_block, f"secrets {_FINDINGS_TYPE}"
    )
