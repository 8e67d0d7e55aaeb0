"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, then again after `nearlake.llm.disguises` normalizes homoglyphs and
spelled-out digits, "at" and "dot". Matches from the second pass are mapped back to offsets in the
original text. All patterns run in linear time, and no shuffle is required.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from nearlake.functions.batches import ColumnLike
from nearlake.llm.disguises import PII_PREFILTER_PATTERN, deobfuscate
from nearlake.llm.texts import apply_sliced_udf, sanitize_text

KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

_NAME_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_NAME_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_NAME_CHARACTER}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost email matches without retrying at every character of a long word."""
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _EMAIL_AT_WORD_START.search(text, pos):
        yield match
        pos = match.end()


def _is_ip_address(number: str) -> bool:
    octets = [octet.lstrip("0") for octet in number.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping invalid ones."""
    matchers = (_find_emails, _IP.finditer, _CARD.finditer, _PHONE.finditer)
    for kind, matcher, is_valid in zip(
        KINDS, matchers, (bool, _is_ip_address, _is_card, _is_phone)
    ):
        yield from (
            (kind, *match.span()) for match in matcher(text) if is_valid(match[0])
        )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by kind (in `KINDS` order) and then by position."""
    normalized, source_span = deobfuscate(text)
    raw_spans = set(_find_identifiers(text))
    normalized_spans = () if normalized == text else _find_identifiers(normalized)
    all_spans = raw_spans | {
        (kind, *source_span(start, end)) for kind, start, end in normalized_spans
    }
    sorted_spans = sorted(all_spans, key=lambda span: (KINDS.index(span[0]), span))
    return [Span(*span, span not in raw_spans) for span in sorted_spans]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            parts += [text[pos : span.start], f"[{span.kind.upper()}]"]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def _scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    for text, is_candidate in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist(),
    ):
        yield text, find_spans(text) if is_candidate else []


def detect_pii(text: ColumnLike) -> Column:
    """Return an array of the PII spans in the full text, or an empty array for null or empty text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``disguised`` flag for obfuscated matches. Spans may overlap, and an obfuscated match never
    replaces a match in the raw text.
    """

    def find_personal_data(texts):
        return pa.array([spans for _, spans in _scan_texts(texts)], _ARROW_SPANS_TYPE)

    return apply_sliced_udf(find_personal_data, _SPANS_TYPE, sanitize_text(text))


def redact(text: ColumnLike) -> Column:
    """Replace each PII span, or group of overlapping spans, with a tag such as ``[EMAIL]``.

    Null input produces an empty string.
    """

    def mask_personal_data(texts):
        return pa.array(
            [_mask_spans(*scan_result) for scan_result in _scan_texts(texts)],
            pa.string(),
        )

    return apply_sliced_udf(mask_personal_data, "string", sanitize_text(text))
