"""Detect secrets by matching plaintext patterns and by decoding and validating encoded candidates.

Long base64 or hex strings are usually hashes, images or identifiers. They are reported as keys or tokens only if
the decoded structure is valid: consistent nested lengths, the expected fields, a header that matches the signature.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.kernels import apply_text_kernel
from tillguard.llm.key_formats import (
    MIN_KEY_BYTES,
    from_base64,
    is_signed_jwt,
    private_key_kind,
)

# Maps each kind of secret to its regex and the minimum ``value`` length to report.
PLAINTEXT_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}

PEM_BLOCK_PATTERN = (
    r"-----BEGIN ([A-Z0-9 ]+)-----(?P<body>(?:[^-]++|-(?!----))*+)-----END \1-----"
)
ENCODED_RUN_PATTERN = re.compile(
    rf"(?a)(?<![\w+/-])(?:(?<=\\)n)?+(?P<line>[\w+/-]{{{MIN_KEY_BYTES * 4 // 3},}}+={{0,2}})"
)
JWT_PATTERN = r"(?a)(?<![\w-])(?=(?P<token>e[wy][\w-]++\.[\w-]++\.[\w-]{43,}))"

# Matches the next line after a literal or escaped newline, skipping source code quotes, operators and comment markers.
CONTINUATION_LINE_PATTERN = re.compile(
    r"""(?a)(?:[ \t"',+.]*+(?:[\r\n]|\\[rn]|\\(?=[\r\n])))++[ \t"'*#>;]*+(?:(?://+|--|\+)[ \t"']++)?"""
    r"(?P<line>[\w+/-]++={0,2})"
)

# Every detectable secret matches this pattern, so other texts are skipped after one fast regex scan.
PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|-----BEGIN |[\w+/-]{32}"""

SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
SPANS_TYPE = "array<struct<kind string, start long, end long, value_start long>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets in each row's ``text``. Null or empty texts have no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. ``value_start`` marks the secret
    itself, which in an assignment follows the name. ``PLAINTEXT_PATTERNS`` yield the leftmost non-overlapping
    matches for each kind. The validated kinds are ``signed_token`` and those ending in ``_key``. Spans are sorted
    by start, then plaintext kinds in listed order, then validated kinds. Spans of different kinds may overlap.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    Texts are scanned in full regardless of length.
    """
    return docs.select(
        "doc_id",
        apply_text_kernel(lambda: _find_secret_spans, SPANS_TYPE).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlaps. Nulls and texts without secrets are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _find_secret_spans(texts).to_pylist())
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(apply_text_kernel(lambda: redact_batch, "string"), "text")
    )


def _find_secret_spans(texts: pa.Array) -> pa.Array:
    row_spans = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        row_spans[row] = sorted(
            [*_find_plaintext_secrets(text), *_find_validated_secrets(text)],
            key=lambda span: span[1],
        )
    return pa.array(row_spans, pa.list_(SPAN_ARROW_TYPE))


def _find_plaintext_secrets(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in PLAINTEXT_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match["value"]) >= min_length:
                yield kind, *match.span(), match.start("value")


def _find_validated_secrets(text: str) -> Iterator[tuple]:
    last_key_end = 0
    pem_blocks = (
        (*match.span(), match[0]) for match in re.finditer(PEM_BLOCK_PATTERN, text)
    )
    for start, end, encoded in sorted(
        [*pem_blocks, *_find_encoded_runs(text)], key=lambda span: (span[0], -span[1])
    ):
        if start >= last_key_end and (kind := _detect_key_kind(encoded)):
            last_key_end = end
            yield kind, start, end, start
    for match in re.finditer(JWT_PATTERN, text):
        if is_signed_jwt(match["token"]):
            yield "signed_token", *match.span("token"), match.start()


def _find_encoded_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, content) for long encoded runs and fixed-width blocks, with and without a trailing line."""
    position = 0
    while first := ENCODED_RUN_PATTERN.search(text, position):
        lines = [first]
        while (last := CONTINUATION_LINE_PATTERN.match(text, lines[-1].end())) and len(
            last["line"]
        ) == len(first["line"]):
            lines.append(last)
        position = lines[-1].end()
        for block in (
            [*lines, last] if last else [],
            lines if len(lines) > 1 else [],
            *zip(lines),
        ):
            if block:
                yield block[0].start("line"), block[-1].end(), _join_encoded_lines(
                    [line["line"] for line in block]
                )


def _join_encoded_lines(lines: list[str]) -> str:
    """Concatenate lines. Slashes are valid base64, so a ``//`` comment prefix is stripped only if all lines have it."""
    is_comment = all(line.startswith("//") for line in lines)
    return "".join(line[2 * is_comment :] for line in lines)


def _detect_key_kind(encoded: str) -> str | None:
    """Return the kind of key in PEM, hex or base64. Config files may base64-encode PEM or escape its newlines."""
    if pem_match := re.fullmatch(PEM_BLOCK_PATTERN, encoded):
        lines = (
            line
            for line in re.split(r"[\r\n]|\\[rn]", pem_match["body"])
            if ":" not in line
        )
        runs = re.findall(r"[A-Za-z0-9+/=]+", " ".join(lines))
        body = _join_encoded_lines(
            [run for run in runs if not re.fullmatch(r"=[^=]{4}|[+/]{1,3}", run)]
        )
        return private_key_kind(from_base64(body))
    hex_match = re.fullmatch(r"(?:0[xX])?((?:[0-9a-fA-F]{2})++)", encoded)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
    if nested_pem := re.search(PEM_BLOCK_PATTERN, decoded.decode("latin-1")):
        return _detect_key_kind(nested_pem[0])
    return private_key_kind(decoded)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])
