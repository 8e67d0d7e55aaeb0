"""Tests for column functions against hand-computed expected values."""

import math
import sys

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, parse_json, struct, to_json

from nearlake.functions import json_values
from nearlake.functions.lvq import lvq8_decode, lvq8_encode, lvq_distance, quantize
from nearlake.functions.text import (
    is_blank,
    lead_paragraph,
    normalize_text,
    parse_page_id,
    render_input,
)
from nearlake.functions.vectors import (
    cosine_distance,
    l2_normalize,
    mean_pool,
    pack,
    vector_status,
)
from tests.brute_force import unit
from tests.helpers import make_clustered_vectors, values, make_vector_df


def _assert_cases(spark, expression, cases, data_type="string"):
    actual = values(
        spark, expression, [(value,) for value, _ in cases], f"x {data_type}"
    )
    assert actual == [expected for _, expected in cases]


def test_normalize_text_treats_exactly_29_code_points_as_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{character}." for character in characters)
    (normalized,) = values(spark, normalize_text("x"), [(text,)], "x string")
    whitespace = {
        before for before, after in zip(text, normalized, strict=True) if after == " "
    }
    assert whitespace == set(filter(str.isspace, characters)) and len(whitespace) == 29


def test_normalize_text(spark):
    cases = [
        (None, ""),
        (" \t a \u00a0\r\n b $1 \\ ", "a b $1 \\"),
        ("é蕭" * 9 + "\tz", "é蕭" * 9 + " z"),
    ]
    _assert_cases(spark, normalize_text("x"), cases)


def test_is_blank(spark):
    cases = [
        (None, True),
        ("", True),
        ("\u3000\x1c\n", True),
        ("\u200b", False),
        ("\na\n", False),
    ]
    _assert_cases(spark, is_blank("x"), cases)


def test_lead_paragraph(spark):
    cases = [
        (None, ""),
        (" \t\n", ""),
        ("a" * 79, "a" * 79),
        ("Head\n\n" + "b" * 80 + "\n\n" + "c" * 90, "b" * 80),
        ("a" * 40 + "\n\n" + "b" * 39, "a" * 40 + " " + "b" * 39),
        ("Head\n" + "b" * 80, "Head " + "b" * 80),
        ("Head\r\n \r\n" + "b" * 80, "b" * 80),
        ("Head\n\u00a0\n" + "b" * 80, "b" * 80),
        ("a" + " " * 90 + "a\n\n" + "b" * 80, "b" * 80),
        ("a" * 1599 + " bb", "a" * 1599 + " "),
        ("\U0001f600" * 1601, "\U0001f600" * 1600),
        ("é x\n\n" * 100_000 + "b" * 80, "b" * 80),
        ("é x" * 100_000, ("é x" * 600)[:1600]),
    ]
    _assert_cases(spark, lead_paragraph("x"), cases)


def test_parse_page_id(spark):
    valid = [("007", 7), ("+8", 8), ("\u2003-9\n", -9), (str(2**63 - 1), 2**63 - 1)]
    invalid = [None, "", "+", "1.0", "1e3", "1_000", "1 2", "1\n2", "٣", str(2**63)]
    _assert_cases(spark, parse_page_id("x"), valid + [(text, None) for text in invalid])


def test_render_input(spark):
    rows = [("T", "{body}", 3)]
    schema = "title string, text string, n int"
    assert values(spark, render_input(), rows, schema) == ["T\n\n{body}"]
    assert values(spark, render_input("{{{n}}} {text}"), rows, schema) == ["{3} {body}"]


def test_vector_status(spark):
    cases = [
        (None, "missing"),
        ([], "wrong_dimension"),
        ([None], "wrong_dimension"),
        ([math.inf, None], "null_value"),
        ([1.0, math.nan], "not_finite"),
        ([-math.inf, 1.0], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([0.0, -1e-44], "usable"),
        ([3e38, 3e38], "usable"),
    ]
    _assert_cases(spark, vector_status("x", 2), cases, "array<float>")


def test_l2_normalize_preserves_zero_vectors_and_nulls(spark):
    cases = [
        ([3.0, 4.0], pytest.approx([0.6, 0.8])),
        (None, None),
        ([0.0, 0.0], [0.0, 0.0]),
    ]
    input_df = spark.createDataFrame([(value,) for value, _ in cases], "x array<float>")
    for df in (input_df, input_df.coalesce(1)):
        assert [row[0] for row in df.select(l2_normalize("x")).collect()] == [
            c[1] for c in cases
        ]


def test_cosine_distance_accepts_array_and_packed_vectors(spark):
    x_axis = lit([2.0, 0.0]).cast("array<float>")
    cases = [
        ([1.0, 0.0], 0.0),
        ([0.0, 3.0], 1.0),
        ([-1.0, 0.0], 2.0),
        ([1.0, 1.0], 0.292893),
    ]
    _assert_cases(spark, cosine_distance(x_axis, pack("x")), cases, "array<float>")


def test_cosine_distance_rejects_dimension_mismatch(spark):
    with pytest.raises(PythonException, match="dimension"):
        values(
            spark,
            cosine_distance("a", "b"),
            [([1.0], [1.0, 2.0])],
            "a array<float>, b array<float>",
        )


def test_mean_pool(spark):
    states = [[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]]
    rows = [(states, [1, 1, 0]), (states, [0, 0, 0])]
    schema = "s array<array<float>>, m array<int>"
    assert values(spark, mean_pool("s", "m"), rows, schema) == [[2.0, 3.0], [0.0, 0.0]]


def test_quantize_rounds_half_up_and_encodes_constant_vectors_as_zero():
    quantized = quantize(np.array([[0, 0.5, 127.5, 255], [0.5, 0.5, 0.5, 0.5]]))
    assert {name: column.to_pylist() for name, column in quantized.items()} == {
        "lo": [0.0, 0.5],
        "scale": [1.0, 0.0],
        "code": [bytes([0, 1, 128, 255]), bytes(4)],
    }


def test_lvq_decode_is_within_half_step_and_matches_lvq_distance(spark):
    matrix = make_clustered_vectors(5, 4)
    query = lit(matrix[0].tolist()).cast("array<float>")
    encoded_df = make_vector_df(spark, matrix).select(
        "doc_id", lvq8_encode("embedding").alias("c")
    )
    decoded_df = encoded_df.select("doc_id", "c.*").select(
        "doc_id", "scale", lvq8_decode(), lvq_distance(query)
    )
    for doc_id, scale, decoded, distance in decoded_df.collect():
        assert np.abs(decoded - unit(matrix[doc_id])).max() <= scale / 2 + 1e-7
        assert distance == round(((unit(matrix[0]) - decoded) ** 2).sum() / 2, 6)


def test_parse_json_file_requires_exactly_one_value(spark):
    malformed = [
        b"",
        b'{"a": 1',
        b'{"a": 1} x',
        b'{"a": 1}, "x"',
        b'{"a": 1}]',
        b'"\xff"',
        b"[NaN]",
    ]
    cases = [(b' {"b": [1],\n"a": null}\n', '{"a":null,"b":[1]}')] + [
        (b, None) for b in malformed
    ]
    cases += [(b'{"a": 1, "b": {"c": 2, "c": 3}, "a": 4}', '{"a":4,"b":{"c":3}}')]
    _assert_cases(
        spark, json_values.json_text(json_values.parse_json_file("x")), cases, "binary"
    )


def test_json_getters_do_not_coerce_types(spark):
    value = parse_json("x")
    getters = struct(json_values.json_integer(value), json_values.json_string(value))
    cases = [
        ("7", (7, None)),
        ("7.0", (7, None)),
        ("7e8", (7 * 10**8, None)),
        ('"7"', (None, "7")),
    ]
    null_cases = [
        (text, (None, None)) for text in ("7.5", "true", "null", "[7]", str(2**63))
    ]
    _assert_cases(spark, getters, cases + null_cases)


def test_json_equals_compares_values_not_formatting(spark):
    pairs = [
        ('{"a": 100, "b": [0.00001]}', '{"b": [1e-5], "a": 1e2}', True),
        ('{"a": "1e2"}', '{"a": "100"}', False),
        ('{"a": 1}', '{"a": "1"}', False),
        ("[1, 2]", "[2, 1]", False),
        (str(2**60), str(2**60 + 1), False),
        (None, None, False),
    ]
    is_equal = json_values.json_equals(*(to_json(parse_json(name)) for name in "ab"))
    assert values(spark, is_equal, pairs, "a string, b string, c boolean") == [
        p[2] for p in pairs
    ]
