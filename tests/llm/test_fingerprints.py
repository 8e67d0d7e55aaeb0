import random
import struct
from collections import Counter

import xxhash
from pyspark.sql.functions import col, lit, size

from nearlake.llm import fingerprints
from nearlake.llm.fingerprints import (
    CHARACTERS,
    as_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.helpers import get_query_plan, values
from tests.llm.corpora import apply_random_edits, prose, make_text_df


def compute_fingerprints(spark, texts, **options):
    fingerprinted_df = with_fingerprint(make_text_df(spark, texts), **options)
    return [row["fingerprint"] for row in fingerprinted_df.collect()]


def match_fraction(left, right):
    return sum(a == b for a, b in zip(left, right)) / len(left)


def spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def reference_order_minhash(text, k, tuple_size, length):
    """Compute Order MinHash naively: yield each permutation's minimal k-mers in text order."""
    tokens = text.split()
    occurrences = Counter()
    ranked = []
    for position in range(max(len(tokens) - k, 0) + 1):
        kmer = tuple(tokens[position : position + k])
        kmer_hash = spark_hash(*map(str.encode, kmer)) >> 30 << 30
        rank = (
            spark_hash(
                struct.pack("<q", kmer_hash), struct.pack("<i", occurrences[kmer])
            )
            >> 30
            << 30
        )
        ranked.append((rank, position, kmer))
        occurrences[kmer] += 1
    for permutation in range(length):
        origin = (permutation << 64) // length - (1 << 63)
        smallest = sorted(ranked, key=lambda entry: (entry[0] - origin) % 2**64)[
            :tuple_size
        ]
        yield tuple(kmer for _, _, kmer in sorted(smallest, key=lambda entry: entry[1]))


def test_hashes_match_iff_reference_minhash_tuples_match(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(40)]
    actual = compute_fingerprints(spark, texts, k=2, tuple_size=3, length=16)
    expected = [list(reference_order_minhash(text, 2, 3, 16)) for text in texts]
    for hashes, tuples in zip(zip(*actual), zip(*expected)):
        assert len(set(hashes)) == len(set(tuples)) == len(set(zip(hashes, tuples)))


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(1)
    sentences = [prose(rng, 60) for _ in range(20)]
    text = " ".join(sentences)
    variants = [
        apply_random_edits(rng, text, 12),
        apply_random_edits(rng, text, 300),
        " ".join(sentences[::-1]),
    ]
    variants += [f"{text} {text}", prose(rng, 1200, "bb")]
    original, *others = compute_fingerprints(spark, [text, *variants], length=256)
    few_edits, many_edits, reordered, repeated, unrelated = (
        match_fraction(original, other) for other in others
    )
    assert few_edits > 0.85 > many_edits > 0.05 > unrelated
    assert reordered < 0.25 and repeated < 0.45


def test_fingerprint_handles_edge_case_texts(spark):
    long_text = prose(random.Random(2), 150_000)
    texts = [
        None,
        "",
        "one",
        "one",
        "two",
        "漢字" * 9,
        "漢字" * 9 + "かな",
        "x" * 300_000,
    ]
    actual = compute_fingerprints(
        spark, [*texts, long_text, long_text + " ka ku" * 20_000]
    )
    assert actual[0] == actual[1] and actual[2] == actual[3]
    assert len({tuple(hashes) for hashes in actual}) == 8 and {
        len(hashes) for hashes in actual
    } == {64}
    assert compute_fingerprints(spark, []) == []


def test_character_kmers_capture_subword_similarity(spark):
    pair = compute_fingerprints(
        spark, ["internationalization", "internationalisation"], unit=CHARACTERS
    )
    assert 0.4 < match_fraction(*pair) < 1


def test_preserves_other_columns_and_avoids_shuffles_and_python_udfs(spark, capsys):
    docs = make_text_df(spark, ["a b c"]).withColumn("fingerprint", lit(1))
    fingerprinted_df = with_fingerprint(docs)
    assert fingerprinted_df.columns == docs.columns
    assert (
        fingerprinted_df.drop("fingerprint").collect()
        == docs.drop("fingerprint").collect()
    )
    plan = get_query_plan(fingerprinted_df.filter(size("fingerprint") > 0), capsys)
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_column_helpers(spark):
    rows = [([-1, 0, 255, 7], [-1, 1, 255, 8])]
    schema = "a array<int>, b array<int>"
    assert values(spark, fingerprint_similarity("a", "b"), rows, schema) == [0.5]
    assert values(spark, as_hex("a"), rows, schema) == [
        "ffffffff00000000000000ff00000007"
    ]
    cases = [
        (list(range(0, 2 * n, 2)), v) for n in range(10) for v in range(-1, 2 * n + 1)
    ]
    count_expr = fingerprints.count_below(col("a"), col("v"))
    expected = [sum(x < v for x in a) for a, v in cases]
    assert values(spark, count_expr, cases, "a array<int>, v int") == expected
