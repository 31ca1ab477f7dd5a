"""Detect and redact credentials in text.

Three patterns are reported without validation: `assign` (a password, token or key assignment, including its name),
`access` (a cloud access key id) and `hex` (a long hexadecimal string). Any other base64 or hex sequence is only a
candidate: it is decoded, and reported if the bytes parse as a private key or a signed token.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from tillworks.llm.corpus import sanitise_text
from tillworks.llm.key_formats import (
    KEY_PREFIXES,
    decode_base64,
    is_signed_token,
    detect_private_key,
)
from tillworks.llm.tasks import ship_library

PATTERN_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Key files are line-wrapped; in JSON or source code the line breaks appear as escape sequences.
LINE_BREAK_PATTERN = r"(?:\r?\n[\x20\t]*|(?:\\r)?\\n)"
BASE64_LINE_PATTERN = re.compile(rf"{LINE_BREAK_PATTERN}?([A-Za-z0-9+/_-]+)")
BASE64_CANDIDATE_PATTERN = re.compile(
    rf"[A-Za-z0-9+/_-](?<!\\n)[A-Za-z0-9+/_-]{{39,}}(?:{LINE_BREAK_PATTERN}[A-Za-z0-9+/_-]+)*"
)
HEX_CANDIDATE_PATTERN = re.compile(r"[0-9A-Fa-f]{48,}")
TOKEN_CANDIDATE_PATTERN = re.compile(
    r"(?:(?<![\w-])|(?<=\\n))(?=(e[\w-]{9,})\.[\w-]*\.([\w-]{40,}))", re.ASCII
)
# More than twice the base64 length of a 16,384-bit RSA key.
MAX_KEY_CHARS = 32_768
# Every secret contains a match. Arrow's regex engine finds the few matching texts much faster than `re`.
PREFILTER_PATTERN = rf"(?i:{ASSIGNMENT_PATTERN.pattern})|{ACCESS_KEY_PATTERN.pattern}|{HEX_PATTERN.pattern}|[A-Za-z0-9+/_-]{{40}}"
MAX_ENCODING_DEPTH = 2

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A secret's kind and code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column: an array of the (kind, start, end) spans that `find_secrets` detects in `text`.

    Null or empty text gives an empty array. Each text is scanned in full and independently, so duplicate rows and
    nulls in other columns need no special handling. All columns are preserved, but an existing `secrets` is replaced.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: find_secrets(text) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], SPANS_TYPE
        )

    return docs.withColumn("secrets", find_secrets_udf(sanitise_text()))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace every secret in `text` with `placeholder`, merging overlapping spans. Nulls are preserved.

    For assignments, only the value is redacted.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: redact(text, placeholder) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return docs.withColumn("text", coalesce(redact_udf(sanitise_text()), "text"))


def find_secrets(text: str, values_only: bool = False) -> list[Span]:
    """Return all secret spans sorted by start, with `PATTERN_KINDS` first (in that order) on ties. Kinds may overlap.

    An `assign` span starts at the name, or at the value if `values_only` is set.
    """
    assignments = (
        match
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    )
    spans = [
        *(
            Span("assign", *match.span(2 if values_only else 0))
            for match in assignments
        ),
        *(Span("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)),
        *(Span("hex", *match.span()) for match in HEX_PATTERN.finditer(text)),
        *_find_validated_secrets(text, MAX_ENCODING_DEPTH),
    ]
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, placeholder: str) -> str:
    parts, position = [], 0
    for span in find_secrets(text, values_only=True):
        if span.start >= position:
            parts += [text[position : span.start], placeholder]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[Span]:
    for match in TOKEN_CANDIDATE_PATTERN.finditer(text):
        if is_signed_token(*match.groups()):
            yield Span("signed_token", match.start(), match.end(2))
    for match in HEX_CANDIDATE_PATTERN.finditer(text):
        if secret := _detect_secret(
            bytes.fromhex(match[0][: len(match[0]) // 2 * 2]), max_depth
        ):
            yield Span(secret[0], match.start(), match.start() + 2 * secret[1])
    for match in BASE64_CANDIDATE_PATTERN.finditer(text):
        yield from _scan_base64_lines(
            text, list(BASE64_LINE_PATTERN.finditer(text, *match.span())), max_depth
        )


def _scan_base64_lines(
    text: str, lines: list[re.Match], max_depth: int
) -> Iterator[Span]:
    """Yield the spans of secrets in a block of base64 lines.

    A key may start on any line, and its length fields determine where it ends. Nested encodings are only
    checked from the start of the block.
    """
    block, end = "".join(line[1] for line in lines), 0
    offsets = list(itertools.accumulate((len(line[1]) for line in lines), initial=0))
    for line, offset in zip(lines, offsets):
        if line.start(1) < end or (
            offset
            and not decode_base64(block[offset : offset + 24]).startswith(KEY_PREFIXES)
        ):
            continue
        data = decode_base64(
            block[offset : offset + MAX_KEY_CHARS] if offset else block
        )
        if secret := _detect_secret(data, 0 if offset else max_depth):
            end_offset = offset + math.ceil(4 * secret[1] / 3)
            last_line = bisect.bisect_left(offsets, end_offset) - 1
            end = lines[last_line].start(1) + end_offset - offsets[last_line]
            end += text.startswith("=", end) + text.startswith("==", end)
            yield Span(secret[0], line.start(1), end)


def _detect_secret(data: bytes, max_depth: int) -> tuple[str, int] | None:
    """Return (kind, byte length) if `data` starts with a private key, or with text containing a nested key or token."""
    if key := detect_private_key(data):
        return key
    text = re.match(rb"[\x20-\x7e\t\r\n]*", data)[0].decode()
    nested_span = (
        next(_find_validated_secrets(text, max_depth - 1), None) if max_depth else None
    )
    return (nested_span.kind, len(text)) if nested_span else None
