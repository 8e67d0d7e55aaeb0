"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlake.llm import disguises, pii, queries
from tests.llm.corpora import make_text_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()][::-1]
            passes_luhn = (
                sum(int(c) for n, d in enumerate(digits) for c in str(d << n % 2)) % 10
                == 0
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=24).map("".join)


@settings(max_examples=1500, deadline=None)
@given(
    text_strategy(
        *"a@._+- (0", "b.c", "x@y.z", "1.2.", "256", "4111 1111", "+1 555", " at ", "é"
    )
)
def test_unobfuscated_spans_match_reference_patterns(text):
    unobfuscated_spans = [
        span[:3] for span in pii.find_spans(text) if not span.disguised
    ]
    assert unobfuscated_spans == list(reference_pii_spans(text))


@settings(max_examples=1500, deadline=None)
@given(
    text_strategy(
        *"a._+- ", *" at | AT |_at_|[at]| dot |(.)|one|fünf |a.b|two.".split("|")
    )
)
def test_prefilter_has_no_false_negatives(text):
    matches_prefilter = pc.match_substring_regex(
        pa.scalar(text), disguises.PII_PREFILTER_PATTERN
    ).as_py()
    assert matches_prefilter or not pii.find_spans(text)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at example dot org"),
        ("email", "jane.42 at mail.example.org"),
        ("email", "jane AT example.org"),
        ("email", "jаnе＠ехаmрlе．оrg"),
        ("email", "ﬁ​ona(at)example{.}org"),
        ("ip", "one nine two dot zero dot two dot Five"),
        ("ip", "192[.]0[.]2[.]５"),
        ("card", "four one one one 1111 １１１１ ١١١١"),
        ("phone", "+vier neun, drei null, FÜNF fünf fünf 0 1 2"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "[plus] 1 202 555 0143"),
        ("phone", "＋1 (202) 555–01­𝟒𝟑"),
    ],
)
def test_obfuscated_spans_have_exact_source_offsets(kind, disguised):
    text = f"👋 ﬃ one two​ [dot] ; {disguised} ; nine…"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in pii.find_spans(text)
    ]
    assert actual == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org for one or two dot plots.",
        "We met at noon. At five, six of us left.",
        "Two plus two is four, and 5 plus 120 000 000 is more.",
        "Version 1.2.3 of 2024, order 4111 1111 1111 1112, host 1.2.3.256.",
        "Он сказал: «пора».",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert pii.find_spans(text) == []


def test_column_functions_handle_null_duplicate_and_very_long_texts(spark):
    adversarial_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
        "a at " * 60_000,
    ]
    texts = [
        None,
        "",
        "to a@b.org",
        "to a@b.org",
        "1@10.0.0.1 or c [at] d.org!",
        *adversarial_texts,
    ]
    docs = make_text_df(spark, [*texts, "word " * 300_000 + "+1 202 555 0143"])
    rows = docs.select(pii.redact("text"), pii.detect_pii("text")).collect()
    redacted = [
        "",
        "",
        "to [EMAIL]",
        "to [EMAIL]",
        "[EMAIL] or [EMAIL]!",
        *adversarial_texts,
    ]
    assert [row[0] for row in rows] == [*redacted, "word " * 300_000 + "[PHONE]"]
    assert [len(row[1]) for row in rows] == [0, 0, 1, 1, 3, 0, 0, 0, 0, 1]
    assert docs.limit(0).select(pii.redact("text")).collect() == []


def test_job_lists_unobfuscated_spans(spark, corpus):
    rows_by_id = {
        row["doc_id"]: row
        for row in queries.find_personal_data(spark, corpus).collect()
    }
    for doc in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        row, spans = rows_by_id[doc["doc_id"]], list(
            reference_pii_spans(doc["text"] or "")
        )
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == expected.count(kind) for kind in pii.KINDS)
